"""DuckDB SQL reference implementation of the URL filter's rule matching, used by the tests."""

from assaylake.llm.queries import URL_RULES

PAGES_WITH_RULES = f"""
WITH parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parsed LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(verdict, domain, prefix)
  ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
