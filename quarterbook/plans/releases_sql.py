"""SQL equivalents of the ``releases`` queries that do not read archive contents."""

from quarterbook.plans.common_sql import month_end

_RELEASES = f"""
SELECT {month_end("DATE '2011-09-30'", "3 * step")} AS last_day,
       year(last_day) || 'q' || quarter(last_day) AS release
FROM range(33) AS steps(step)
"""

_FILES = """
SELECT path, arrived_at, string_split(path, '/')[-1] AS name,
       coalesce(array_to_string(string_split(path, '/')[:-2], '/'), '') AS folder
FROM release_zips
"""

SELECT_RELEASES = f"""
SELECT release, path FROM ({_FILES}) JOIN ({_RELEASES}) ON name = release || '.zip'
"""

RELEASE_COVERAGE = f"""
WITH files AS ({_FILES}), expected AS (
    SELECT folder, unnest((SELECT list(r) FROM ({_RELEASES}) r), recursive := true)
    FROM (SELECT DISTINCT folder FROM files)
)
SELECT e.folder, release, path IS NOT NULL AS present,
       CAST(CAST(arrived_at AS DATE) - last_day AS INTEGER) AS delay_days
FROM expected e LEFT JOIN files f ON f.folder = e.folder AND name = release || '.zip'
"""
