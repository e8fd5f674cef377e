"""Structured Streaming jobs that consume the raw zone and the message feeds.

Each feed row has a unique ``feed_id``, an event time ``sent_at`` (when the source produced that version of the
record), an arrival time ``received_at``, and the raw columns of an order or a customer.
"""
