CAST(CASE
    WHEN contains(@, '0000') THEN NULL
    WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(@, '%Y-%m-%d')
    WHEN regexp_full_match(@, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(@, '%m/%d/%Y')
    WHEN regexp_full_match(@, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(@, '%d-%m-%Y')
END AS DATE)
