"""DuckDB SQL for the jobs that parse text lines. SQL can't unpack archives."""

from halfstar.plans.inputs_sql import RATING_SCALE

_IS_ID = "regexp_full_match(trim({}, ' '), '[0-9]{{1,18}}')"

VALIDATED_LINES = f"""
    checked_lines AS (
        SELECT *, CASE
            WHEN len(fields) != 4 THEN 'field_count'
            WHEN NOT {_IS_ID.format("fields[1]")} THEN 'user_id'
            WHEN NOT {_IS_ID.format("fields[2]")} THEN 'item_id'
            WHEN NOT regexp_full_match(trim(fields[3], ' '), '[0-9]+([.][0-9]+)?')
                THEN 'rating_format'
            WHEN NOT coalesce(TRY_CAST(fields[3] AS DECIMAL(38, 36)) IN {RATING_SCALE}, false)
                THEN 'rating_scale'
        END AS reason
        FROM (SELECT *, string_split(line, '::') AS fields FROM rating_lines))"""

ACCEPTED_RATINGS = f"""
    WITH {VALIDATED_LINES}
    SELECT TRY_CAST(fields[1] AS BIGINT) AS user_id, TRY_CAST(fields[2] AS BIGINT) AS item_id,
        TRY_CAST(fields[3] AS DOUBLE) AS rating,
        CASE WHEN {_IS_ID.format("fields[4]")} THEN TRY_CAST(fields[4] AS BIGINT) END AS ts
    FROM checked_lines WHERE reason IS NULL"""

REJECTED_RATING_LINES = f"""
    WITH {VALIDATED_LINES}
    SELECT file_name, line_no, line, reason FROM checked_lines WHERE reason IS NOT NULL"""

PARSED_MOVIE_LINES = f"""
    SELECT file_name, line_no,
        CASE WHEN {_IS_ID.format("fields[1]")} THEN TRY_CAST(fields[1] AS BIGINT) END AS item_id,
        coalesce(fields[2], '') AS title,
        coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS fields FROM movie_lines)"""
