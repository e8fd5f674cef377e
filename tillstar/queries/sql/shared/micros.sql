CAST(CAST(@ AS DECIMAL(28, 6)) * 1000000 AS HUGEINT)
