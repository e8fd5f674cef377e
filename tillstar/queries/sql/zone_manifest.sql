WITH listed AS (
    SELECT string_split(file_path, '/')[-1] AS name, strlen(body) AS size,
        left(file_path, length(file_path) - length(name) - 1) AS folder
    FROM landing_files
    WHERE starts_with(file_path, 'raw/')
)
SELECT folder, count(*) AS data_files, CAST(sum(size) AS BIGINT) AS total_bytes,
    first(name ORDER BY size DESC, name) AS largest_file, max(size) AS largest_bytes
FROM listed
WHERE size > 0 AND name[1] NOT IN ('_', '.')
GROUP BY folder
