WITH listed(action, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), spellings AS (
    SELECT page_id, true AS literal, host, path FROM parsed
    UNION ALL
    SELECT page_id, false, regexp_replace(regexp_replace(host, '(?s).*@', ''), '\.?(:\d*)?\z', ''),
           if(path = '', '/', path)
    FROM parsed
), winners AS (
    SELECT page_id, literal, action, rule_host || rule_path AS name
    FROM spellings JOIN listed
      ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY literal DESC, length(name) DESC, action DESC) = 1
)
SELECT page_id, host, path, if(literal, name, NULL) AS rule, coalesce(action, 'allow') AS verdict,
       if(literal, NULL, name) AS canonical_rule
FROM parsed LEFT JOIN winners USING (page_id)
