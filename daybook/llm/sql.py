"""DuckDB reference SQL defining the expected results of queries that can be expressed in SQL."""

URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), forms AS (
    SELECT page_id, TRUE AS as_written, host, path FROM parts
    UNION ALL
    SELECT page_id, FALSE,
           regexp_replace(regexp_replace(host, '(?s)^.*@', ''), '\.?(:[0-9]*)?$', ''),
           list_reduce(string_split(path, '/'), lambda way, name: CASE
               WHEN name = '..' THEN regexp_replace(way, '/[^/]*$', '')
               WHEN name IN ('', '.') THEN way
               ELSE way || '/' || name
           END) || if(regexp_matches(path, '(^|/)\.{0,2}$'), '/', '')
    FROM (SELECT page_id, host, coalesce(try(url_decode(path)), path) AS path FROM parts)
), fits AS (
    SELECT page_id, as_written, r.host || r.path AS rule, verdict
    FROM forms f JOIN rules r
      ON ends_with('.' || f.host, '.' || r.host) AND starts_with(f.path, r.path)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY as_written DESC, length(rule) DESC, verdict DESC
    ) = 1
)
SELECT page_id, host, path, if(as_written, rule, NULL) AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN fits USING (page_id)
"""
