"""DuckDB reference SQL for the order queries, run against views named after the input tables."""

from hoptally.functions.csv_fields import NULL_MARKERS
from hoptally.plans.orders.records import ORDER_FIELDS, ORDER_COLUMNS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_COLUMNS = ", ".join(ORDER_COLUMNS)
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_PRICE_PREDICATE = "price > 300 AND NOT isnan(price)"
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "string": "(?s).*",
}


def _try_cast_sql(field: str, sql_type: str) -> str:
    return f"if(regexp_full_match({field}, '{_TYPE_PATTERNS[sql_type]}'), try_cast({field} AS {sql_type}), NULL)"


_TYPED_COLUMNS = ", ".join(
    f"{_try_cast_sql(f'fields[{i}]', field.sql_type)} AS {field.column}"
    for i, field in enumerate(ORDER_FIELDS, 1)
)
_CAST_FAILED_PREDICATE = " OR ".join(
    f"(fields[{i}] IS NOT NULL AND {name} IS NULL)"
    for i, name in enumerate(ORDER_COLUMNS, 1)
)

EXPORT_PREDICATE = (
    f"category = 'Electronics' AND payment_method = 'PayPal' AND {_PRICE_PREDICATE}"
)

PARSED_RECORDS = f"""
    records AS (
        SELECT line_id, file_name, regexp_full_match(line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') AS well_quoted,
               regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)
                   .list_transform(lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
                   .list_transform(lambda f: if(f IN ({_MISSING_MARKERS_SQL}), NULL, f)) AS fields
        FROM order_csv_lines WHERE line != '' AND NOT starts_with(line, 'OrderID,')),
    parsed AS (
        SELECT line_id, file_name, {_TYPED_COLUMNS},
               CASE WHEN NOT well_quoted THEN 'bad_quoting' WHEN len(fields) > 10 THEN 'too_many_fields'
                    WHEN {_CAST_FAILED_PREDICATE} THEN 'bad_value' ELSE 'ok' END AS status
        FROM records)"""

EXPORTED_RECORDS = f"WITH {PARSED_RECORDS} SELECT {_COLUMNS} FROM parsed WHERE status = 'ok' AND {EXPORT_PREDICATE}"

EXPORTED_IN_INPUT_ORDER = f"""
    WITH {PARSED_RECORDS}
    SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS position, {_COLUMNS}
    FROM parsed WHERE status = 'ok' AND {EXPORT_PREDICATE}"""

INGESTED_RECORDS = f"""
    WITH {PARSED_RECORDS}
    SELECT line_id, file_name, status, {_COLUMNS} FROM parsed WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT line_id, file_name, status FROM parsed WHERE status != 'ok'"""

INFERRED_TYPES = f"""
    WITH {PARSED_RECORDS},
    cells AS (
        SELECT file_name, unnest({[field.heading for field in ORDER_FIELDS]}) AS column_name, unnest(fields) AS cell
        FROM records WHERE well_quoted AND len(fields) <= 10)
    SELECT file_name, column_name,
           CASE WHEN count({_try_cast_sql("cell", "bigint")}) = count(*) THEN 'integer'
                WHEN count({_try_cast_sql("cell", "double")}) = count(cell) THEN 'float' ELSE 'text' END AS inferred_type,
           count(*) AS records, count(*) - count(cell) AS missing
    FROM cells GROUP BY ALL"""

MERGED_ORDERS = f"""
    WITH {PARSED_RECORDS},
    newest AS (
        SELECT {_COLUMNS} FROM parsed WHERE status = 'ok' AND order_id IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id))
    SELECT *, 'kept' AS origin FROM order_sheet ANTI JOIN newest USING (order_id)
    UNION ALL
    SELECT *, if(order_id IN (SELECT order_id FROM order_sheet), 'updated', 'inserted') FROM newest"""

ORDERS_AFTER_CSV_ROUND_TRIP = f"""
    SELECT * REPLACE (
        if(isnan(price), NULL, price) AS price,
        if(product_name IN ({_MISSING_MARKERS_SQL}), NULL, product_name) AS product_name,
        if(category IN ({_MISSING_MARKERS_SQL}), NULL, category) AS category,
        if(city IN ({_MISSING_MARKERS_SQL}), NULL, city) AS city,
        if(payment_method IN ({_MISSING_MARKERS_SQL}), NULL, payment_method) AS payment_method,
        if(order_status IN ({_MISSING_MARKERS_SQL}), NULL, order_status) AS order_status)
    FROM order_sheet"""

SEGMENT_MANIFEST = f"""
    SELECT category, payment_method, count(*) AS orders, min(price) AS min_price, max(price) AS max_price
    FROM order_sheet WHERE {_PRICE_PREDICATE} AND category != '' AND payment_method != '' GROUP BY ALL"""

FILTER_FUNNEL = """
    SELECT CASE WHEN category IS NULL THEN 'missing' WHEN category = 'Electronics' THEN 'pass'
                ELSE 'fail' END AS category_test,
           CASE WHEN price IS NULL OR isnan(price) THEN 'missing' WHEN price > 300 THEN 'pass'
                ELSE 'fail' END AS price_test,
           CASE WHEN payment_method IS NULL THEN 'missing' WHEN payment_method = 'PayPal' THEN 'pass'
                ELSE 'fail' END AS payment_test,
           count(*) AS orders
    FROM order_sheet GROUP BY ALL"""

REVENUE_BY_CITY_MONTH = f"""
    SELECT city, date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
           count(DISTINCT customer_id) AS customers, round(coalesce(sum(price * quantity), 0), 2) AS revenue
    FROM order_sheet WHERE {EXPORT_PREDICATE} GROUP BY ALL"""

TOP_PRODUCTS = """
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product_name)::INT AS rank,
           product_name, count(*) AS orders
    FROM order_sheet WHERE category IS NOT NULL AND product_name IS NOT NULL
    GROUP BY category, product_name QUALIFY rank <= 20"""
