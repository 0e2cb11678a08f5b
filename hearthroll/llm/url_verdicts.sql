WITH sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
fitted AS (
    SELECT *, (
        SELECT arg_max({'rule': sites.host || sites.path, 'verdict': verdict}, length(sites.host || sites.path))
        FROM sites
        WHERE ends_with('.' || urls.host, '.' || sites.host) AND starts_with(urls.path, sites.path)
    ) AS site
    FROM urls
)
SELECT page_id, host, path, site.rule,
       CASE WHEN site IS NOT NULL THEN site.verdict
            WHEN regexp_matches(host, 'casino|pills|spam') OR regexp_matches(path, '/login(/|$)|\.(exe|zip)$') THEN 'block'
            ELSE 'allow' END AS verdict
FROM fitted
