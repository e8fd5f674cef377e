CASE WHEN regexp_full_match(@, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(@, ' ') AS BIGINT) END
