"""DuckDB reference SQL for the register queries, run against views named after the input tables."""

WITH_DECODED_REQUESTS = """
    WITH parsed AS (SELECT DISTINCT *, if(json_valid(body), body, 'null')::JSON AS document FROM register_requests),
    requests AS (
        SELECT *, if(method = 'POST',
                     try_cast(regexp_extract(document ->> '$.num', '^(-?[0-9]+)([.]0+)?$', 1) AS BIGINT), NULL) AS num
        FROM parsed),
    last_writes AS (
        SELECT register_id, num, request_id, sent_at AS written_at, count(*) OVER (PARTITION BY register_id) AS writes
        FROM requests WHERE num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY register_id ORDER BY sent_at DESC, request_id DESC) = 1),
    registers AS (
        SELECT register_id, coalesce(num, 0) AS num, request_id, written_at, coalesce(writes, 0) AS writes
        FROM (SELECT DISTINCT register_id FROM requests) LEFT JOIN last_writes USING (register_id))"""

_REGISTER_WINDOW = "(PARTITION BY register_id ORDER BY sent_at, request_id)"

CURRENT_VALUES = f"{WITH_DECODED_REQUESTS} SELECT register_id, num, written_at, writes FROM registers"

DECODED_WRITES = f"""
    {WITH_DECODED_REQUESTS}
    SELECT request_id, register_id, num, if(num IS NULL, 'error', 'ok') AS status,
           CASE WHEN num IS NOT NULL THEN NULL WHEN json_type(document) != 'OBJECT' THEN 'bad_json'
                WHEN (document ->> '$.num') IS NULL THEN 'missing_num' ELSE 'bad_num' END AS reason
    FROM requests WHERE method = 'POST'"""

REQUEST_REPLIES = f"""
    {WITH_DECODED_REQUESTS},
    replayed AS (SELECT *, coalesce(last_value(num IGNORE NULLS) OVER {_REGISTER_WINDOW}, 0) AS held FROM requests)
    SELECT request_id, register_id, if(replayed.num IS NOT NULL OR method = 'GET', 'ok', 'error') AS status,
           if(status = 'ok', held, NULL) AS num,
           if(method = 'GET', held::VARCHAR, '{{"num":' || replayed.num || ',"status":"ok"}}') AS reply
    FROM replayed"""

VALUE_HISTORY = f"""
    {WITH_DECODED_REQUESTS},
    changes AS (
        SELECT *, num IS DISTINCT FROM lag(num) OVER {_REGISTER_WINDOW} AS differs FROM requests WHERE num IS NOT NULL),
    runs AS (SELECT *, count(*) FILTER (differs) OVER {_REGISTER_WINDOW} AS version FROM changes)
    SELECT register_id, version, num, min(sent_at) AS valid_from,
           lead(min(sent_at)) OVER (PARTITION BY register_id ORDER BY version) AS valid_to, count(*) AS writes
    FROM runs GROUP BY register_id, version, num"""
