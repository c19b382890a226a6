WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), patterned AS (
    SELECT *,
           CASE WHEN path LIKE '/%wp-admin/%' THEN '*/*wp-admin/'
                WHEN path LIKE '/__/search/%' THEN '*/??/search/'
                WHEN path LIKE '/%login%' THEN '*/*login'
                WHEN path LIKE '/%.exe%' THEN '*/*.exe'
                WHEN '.' || host LIKE '%.ads.%' THEN 'ads.*'
                WHEN '.' || host LIKE '%.m.%' THEN 'm.*' END AS pattern
    FROM parts
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       if(rule_host IS NULL, pattern, NULL) AS pattern
FROM patterned
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
