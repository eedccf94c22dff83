"""Reference SQL (DuckDB dialect) stating what each query returns.

These are independent formulations of the same rules, written as plain SQL
over the raw tables registered as views ``product_lines``, ``type_lines``
and ``vote_rows``.  Tests run them in DuckDB and compare with the Spark
queries, so a mistake in the Spark expressions and the same mistake here
would have to coincide to go unnoticed.  Queries whose result is not fixed
(estimates, written files in any order, failures) have no entry.
"""

from __future__ import annotations

PRODUCT_HEADER = "ProductId, ProductName, ProductTypeId, Price"
TYPE_HEADER = "ProductTypeId, ProductType"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _int32(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _decimal(x: str) -> str:
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _fields(line: str) -> str:
    stripped = f"regexp_replace({line}, ',+$', '')"
    return (
        f"(CASE WHEN {line} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, ',') END)"
    )


def _kept(table: str, header: str) -> str:
    return f"SELECT * FROM {table} WHERE NOT (line = '' OR contains(line, '{header}'))"


# Product lines kept by the header filter, split into fields.
PRODUCT_SPLIT = f"""
p_kept AS ({_kept('product_lines', PRODUCT_HEADER)}),
p_split AS (SELECT line_id, file, line_no, line, {_fields('line')} AS f FROM p_kept)"""

# Product lines parsed into the four-field schema with their problem.
PRODUCT_PARSE = PRODUCT_SPLIT + f""",
p_raw AS (
  SELECT line_id, file, line_no, line, f, len(f) AS n,
         {_int32(_trim('f[1]'))} AS pid, {_trim('f[2]')} AS pname,
         {_int32(_trim('f[3]'))} AS ptype, {_int32(_trim('f[4]'))} AS pprice
  FROM p_split),
p_parsed AS (
  SELECT *, CASE WHEN n < 4 THEN 'too_few_fields' WHEN pid IS NULL THEN 'bad_product_id'
                 WHEN ptype IS NULL THEN 'bad_type_id' WHEN pprice IS NULL THEN 'bad_price' END AS problem
  FROM p_raw),
p_valid AS (SELECT line_id, pid, pname, ptype, pprice FROM p_parsed WHERE problem IS NULL)"""

# Type lines parsed into the two-field schema with their problem.
TYPE_PARSE = f"""
t_kept AS ({_kept('type_lines', TYPE_HEADER)}),
t_split AS (SELECT line_id, file, line_no, line, {_fields('line')} AS f FROM t_kept),
t_raw AS (
  SELECT line_id, file, line_no, line, len(f) AS n, {_int32(_trim('f[1]'))} AS tid, {_trim('f[2]')} AS tname
  FROM t_split),
t_parsed AS (
  SELECT *, CASE WHEN n < 2 THEN 'too_few_fields' WHEN tid IS NULL THEN 'bad_type_id' END AS problem
  FROM t_raw),
t_valid AS (SELECT line_id, tid, tname FROM t_parsed WHERE problem IS NULL)"""

_JOINED = """t.line_id AS type_line_id, t.tid AS type_id, t.tname AS type_name,
       p.line_id AS product_line_id, p.pid AS product_id, p.pname AS product_name,
       p.ptype AS product_type_id, p.pprice AS price"""


def _join(how: str, cond: str = "t.tid = p.ptype") -> str:
    return f"WITH {PRODUCT_PARSE},{TYPE_PARSE}\nSELECT {_JOINED} FROM t_valid t {how} JOIN p_valid p ON {cond}"


HEADER_FILTER = f"{_kept('product_lines', PRODUCT_HEADER).replace('SELECT *', 'SELECT line_id, file, line_no, line')}"

TYPED_INGEST = f"""WITH {PRODUCT_PARSE}
SELECT line_id,
       CASE WHEN problem IS NULL THEN pid END AS ProductId,
       CASE WHEN problem IS NULL THEN pname END AS ProductName,
       CASE WHEN problem IS NULL THEN ptype END AS ProductTypeId,
       CASE WHEN problem IS NULL THEN pprice END AS Price,
       problem
FROM p_parsed"""

TYPE_INGEST = f"""WITH {TYPE_PARSE}
SELECT line_id, CASE WHEN problem IS NULL THEN tid END AS ProductTypeId,
       CASE WHEN problem IS NULL THEN tname END AS ProductType, problem
FROM t_parsed"""

PRODUCT_LINE_QUARANTINE = f"""WITH {PRODUCT_PARSE}
SELECT line_id, file, line_no, line, problem FROM p_parsed WHERE problem IS NOT NULL"""

TYPE_LINE_QUARANTINE = f"""WITH {TYPE_PARSE}
SELECT line_id, file, line_no, line, problem FROM t_parsed WHERE problem IS NOT NULL"""

KEY_BY_FIELD = f"""WITH {PRODUCT_SPLIT},
k AS (SELECT line_id, f, len(f) AS n, {_int32(_trim('f[1]'))} AS key FROM p_split),
kp AS (SELECT *, CASE WHEN n < 4 THEN 'too_few_fields' WHEN key IS NULL THEN 'bad_key' END AS problem FROM k)
SELECT line_id, CASE WHEN problem IS NULL THEN key END AS key,
       CASE WHEN problem IS NULL THEN array_to_string(f[1:4], ',') END AS value, problem
FROM kp"""

EXTRACT_NUMERIC = f"""WITH {PRODUCT_SPLIT},
x AS (SELECT line_id, len(f) AS n, {_decimal(_trim('f[4]'))} AS price FROM p_split)
SELECT line_id, price,
       CASE WHEN n < 4 THEN 'too_few_fields' WHEN price IS NULL THEN 'bad_price' END AS problem
FROM x"""

REPORT_LINES = f"""WITH {PRODUCT_SPLIT}
SELECT line_id, 'product info: ' || array_to_string(f[1:4], ',') AS report FROM p_split WHERE len(f) >= 4"""

LOAD_AUDIT = f"""WITH {PRODUCT_PARSE},
a AS (
  SELECT l.file, l.arrived_at, l.line_no,
         contains(l.line, '{PRODUCT_HEADER}') AS is_header, l.line = '' AS is_blank, p.problem,
         p.line_id IS NOT NULL AS kept
  FROM product_lines l LEFT JOIN p_parsed p ON l.line_id = p.line_id)
SELECT file, min(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE kept AND problem IS NULL) AS valid_rows,
       count(*) FILTER (WHERE kept AND problem IS NOT NULL) AS problem_rows,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM a GROUP BY file"""

DUPLICATE_PRODUCT_LINES = f"""WITH {PRODUCT_SPLIT}
SELECT line, count(*) AS copies, count(DISTINCT file) AS files, min(line_id) AS first_line_id
FROM p_split GROUP BY line HAVING count(*) >= 2"""

CONFLICTING_PRODUCT_IDS = f"""WITH {PRODUCT_PARSE}
SELECT pid AS product_id, count(DISTINCT (pname, ptype, pprice)) AS versions, count(*) AS product_rows,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM p_valid GROUP BY pid HAVING count(DISTINCT (pname, ptype, pprice)) >= 2"""

JOIN_RIGHT_OUTER = _join("RIGHT")
JOIN_FULL_OUTER = _join("FULL")
JOIN_LEFT_OUTER = _join("LEFT")
JOIN_INNER = _join("INNER", "t.tid = p.pid")
JOIN_USING = _join("INNER")

_RENDER = (
    "coalesce(CAST(product_id AS VARCHAR), 'null') || ',' || coalesce(product_name, 'null') || ',' || "
    "coalesce(CAST(price AS VARCHAR), 'null') || ',' || coalesce(type_name, 'null')"
)

JOIN_FLATTEN = f"""SELECT type_line_id, product_line_id, {_RENDER} AS text FROM ({JOIN_RIGHT_OUTER})"""


def _catalog(how: str) -> str:
    return f"""SELECT product_line_id, type_line_id, product_id AS ProductId, product_name AS ProductName,
       price AS Price, type_name AS ProductType, {_RENDER} AS text FROM ({_join(how)})"""


CATALOG_JOIN_JOB = _catalog("RIGHT")
CATALOG_FULL_JOIN_JOB = _catalog("FULL")

ORPHAN_PRODUCTS = f"""WITH {PRODUCT_PARSE},{TYPE_PARSE}
SELECT line_id AS product_line_id, pid AS product_id, ptype AS product_type_id
FROM p_valid WHERE ptype NOT IN (SELECT tid FROM t_valid)"""

UNUSED_TYPES = f"""WITH {PRODUCT_PARSE},{TYPE_PARSE}
SELECT line_id AS type_line_id, tid AS type_id, tname AS type_name
FROM t_valid WHERE tid NOT IN (SELECT ptype FROM p_valid)"""

JOIN_MATCH_SUMMARY = f"""WITH {PRODUCT_PARSE},{TYPE_PARSE},
i AS (SELECT count(*) AS c FROM t_valid t JOIN p_valid p ON t.tid = p.ptype),
lo AS (SELECT count(*) AS c FROM t_valid WHERE tid NOT IN (SELECT ptype FROM p_valid)),
ro AS (SELECT count(*) AS c FROM p_valid WHERE ptype NOT IN (SELECT tid FROM t_valid))
SELECT i.c AS inner_rows, lo.c AS left_only_rows, ro.c AS right_only_rows,
       i.c + lo.c AS left_rows, i.c + ro.c AS right_rows, i.c + lo.c + ro.c AS full_rows
FROM i, lo, ro"""

JOIN_KEY_SKEW = f"""WITH {PRODUCT_PARSE},
c AS (SELECT ptype AS type_id, count(*) AS product_rows FROM p_valid GROUP BY ptype),
r AS (SELECT CAST(row_number() OVER (ORDER BY product_rows DESC, type_id ASC) AS INTEGER) AS rank, type_id,
             product_rows, product_rows / (SELECT count(*) FROM p_valid) AS share FROM c)
SELECT rank, type_id, product_rows, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 20"""

APPROX_JOIN_OUTPUT_SIZE = f"""WITH {PRODUCT_PARSE},{TYPE_PARSE},
tc AS (SELECT tid, count(*) AS n FROM t_valid GROUP BY tid)
SELECT CAST(sum(greatest(coalesce(tc.n, 0), 1)) AS DOUBLE) AS estimated_rows, count(*) AS exact_product_rows
FROM p_valid p LEFT JOIN tc ON p.ptype = tc.tid"""


def _keyed(split_cte: str, key_pos: int, width: int) -> str:
    return f"""SELECT {_int32(_trim(f'f[{key_pos}]'))} AS key, array_to_string(f[1:{width}], ',') AS value, len(f) AS n
        FROM {split_cte}"""


_KEYED_BY_TYPE = f"""WITH {PRODUCT_SPLIT},
t_kept AS ({_kept('type_lines', TYPE_HEADER)}),
t_split AS (SELECT line_id, {_fields('line')} AS f FROM t_kept),
pk AS (SELECT key, value FROM ({_keyed('p_split', 3, 4)}) WHERE n >= 4 AND key IS NOT NULL),
tk AS (SELECT key, value FROM ({_keyed('t_split', 1, 2)}) WHERE n >= 2 AND key IS NOT NULL),
u AS (SELECT key, value, 'p' AS tag FROM pk UNION ALL SELECT key, value, 't' AS tag FROM tk)"""

_KEYED_BY_ID = _KEYED_BY_TYPE.replace(_keyed("p_split", 3, 4), _keyed("p_split", 1, 4))

COGROUP = _KEYED_BY_TYPE + """
SELECT key,
       list_sort(coalesce(list(value) FILTER (WHERE tag = 'p'), []::VARCHAR[])) AS products,
       list_sort(coalesce(list(value) FILTER (WHERE tag = 't'), []::VARCHAR[])) AS types
FROM u GROUP BY key"""

COGROUP_PIECES = _KEYED_BY_TYPE + """,
n AS (SELECT key, CASE tag WHEN 'p' THEN 'products' ELSE 'types' END AS side, value,
             (row_number() OVER (PARTITION BY key, tag ORDER BY value) - 1) // 1000 AS piece FROM u)
SELECT key, side, piece, list(value ORDER BY value) AS items FROM n GROUP BY key, side, piece"""

# The latest valid record of every product and type, with its raw fields, and both reports over them.
CURRENT_REPORTS_JOB = f"""WITH {PRODUCT_PARSE}, {TYPE_PARSE},
p AS (SELECT pid, pname, ptype, pprice, array_to_string(f[1:4], ',') AS raw
      FROM p_parsed JOIN (SELECT line_id, arrived_at FROM product_lines) USING (line_id) WHERE problem IS NULL
      QUALIFY row_number() OVER (PARTITION BY pid ORDER BY arrived_at DESC, line_id DESC) = 1),
t AS (SELECT tid, tname, array_to_string(({_fields('line')})[1:2], ',') AS raw FROM t_parsed WHERE problem IS NULL
      QUALIFY row_number() OVER (PARTITION BY tid ORDER BY line_id DESC) = 1)
SELECT 'catalog' AS report, pid AS key,
       replace(pid || ',' || pname || ',' || pprice || ',' || coalesce(tname, 'null'), chr(13), '') AS line
FROM p LEFT JOIN t ON ptype = tid
UNION ALL
SELECT 'cogroup', coalesce(pid, tid),
       replace(coalesce(pid, tid) || ',' || coalesce(p.raw, '0') || ',' || coalesce(t.raw, '0'), chr(13), '')
FROM p FULL JOIN t ON pid = tid"""

COGROUP_BAG_SIZES = _KEYED_BY_TYPE + """
SELECT key, count(*) FILTER (WHERE tag = 'p') AS product_count, count(*) FILTER (WHERE tag = 't') AS type_count
FROM u GROUP BY key"""

COGROUP_CONFLICTS = _KEYED_BY_ID + """
SELECT key, count(*) FILTER (WHERE tag = 'p') AS product_values, count(*) FILTER (WHERE tag = 't') AS type_values
FROM u GROUP BY key
HAVING count(*) FILTER (WHERE tag = 'p') > 1 OR count(*) FILTER (WHERE tag = 't') > 1"""

_PRICES = f"""WITH {PRODUCT_SPLIT},
x AS (SELECT line_id, line, f, {_decimal(_trim('f[4]'))} AS price FROM p_split WHERE len(f) >= 4),
v AS (SELECT * FROM x WHERE price IS NOT NULL)"""

GLOBAL_MEAN = _PRICES + "\nSELECT avg(price) AS mean_price, count(*) AS price_rows FROM v"

SCALAR_BROADCAST = _PRICES + "\nSELECT line_id, price, (SELECT avg(price) FROM v) AS mean_price FROM v"

THRESHOLD_FILTER = _PRICES + "\nSELECT line_id, price FROM v WHERE price >= (SELECT avg(price) FROM v)"

PRICE_SCREEN_JOB = _PRICES + """
SELECT line_id, price, 'product info: ' || array_to_string(f[1:4], ',') AS report
FROM v WHERE price >= (SELECT avg(price) FROM v)"""

PRICE_SCREEN_PER_TYPE = f"""WITH {PRODUCT_PARSE},
m AS (SELECT ptype, avg(pprice) AS type_mean FROM p_valid GROUP BY ptype)
SELECT p.line_id, p.ptype AS product_type_id, p.pprice AS price, m.type_mean
FROM p_valid p JOIN m ON p.ptype = m.ptype WHERE p.pprice >= m.type_mean"""

_VOTES = """v AS (SELECT export_id, exported_at, record['id'] AS id, record['creation_date'] AS creation_date,
                   record['post_id'] AS post_id, record['vote_type_id'] AS vote_type_id FROM vote_rows)"""

_TS = (
    "(CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC') "
    "THEN try_strptime(substr(creation_date, 1, 19), '%Y-%m-%d %H:%M:%S') END)"
)

RECORD_CONFORM = f"""WITH {_VOTES}
SELECT export_id, exported_at, id, creation_date, post_id, vote_type_id,
       CASE WHEN id IS NULL THEN 'missing_required' END AS problem FROM v"""

VOTE_CONFORM_JOB = f"""WITH {_VOTES}
SELECT export_id, exported_at, id, creation_date, post_id, vote_type_id FROM v WHERE id IS NOT NULL"""

VOTE_TIMESTAMP_PARSE = f"""WITH {_VOTES}
SELECT id, creation_date, {_TS} AS creation_ts,
       CASE WHEN creation_date IS NULL THEN 'missing_creation_date'
            WHEN {_TS} IS NULL THEN 'bad_creation_date' END AS date_problem
FROM v"""

VOTE_RECORD_QUARANTINE = f"""WITH {_VOTES},
c AS (SELECT export_id, exported_at, id,
        CASE WHEN id IS NULL THEN 'missing_id'
             WHEN {_TS} IS NULL THEN 'bad_creation_date'
             WHEN post_id IS NULL OR NOT regexp_full_match(post_id, '[0-9]+') THEN 'bad_post_id'
             WHEN vote_type_id IS NULL OR NOT regexp_full_match(vote_type_id, '[0-9]+') THEN 'bad_vote_type_id'
        END AS problem FROM v)
SELECT * FROM c WHERE problem IS NOT NULL"""


def _digits(x: str, t: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS {t}) END)"


VOTE_TYPED_CONFORM = f"""WITH {_VOTES},
t AS (SELECT export_id, exported_at, id AS id_t, creation_date, post_id AS post_t, vote_type_id AS type_t,
             {_digits('id', 'BIGINT')} AS id, {_TS} AS ts, {_digits('post_id', 'BIGINT')} AS post_id,
             {_digits('vote_type_id', 'INTEGER')} AS vote_type_id FROM v),
p AS (SELECT *, CASE WHEN id_t IS NULL THEN 'missing_required'
                     WHEN (id IS NULL) OR (creation_date IS NOT NULL AND ts IS NULL)
                       OR (post_t IS NOT NULL AND post_id IS NULL) OR (type_t IS NOT NULL AND vote_type_id IS NULL)
                     THEN 'bad_value' END AS problem FROM t)
SELECT export_id, exported_at,
       CASE WHEN problem IS NULL THEN id END AS id,
       CASE WHEN problem IS NULL THEN ts END AS creation_date,
       CASE WHEN problem IS NULL THEN post_id END AS post_id,
       CASE WHEN problem IS NULL THEN vote_type_id END AS vote_type_id,
       problem
FROM p"""

VOTE_DEDUP = f"""WITH {_VOTES},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, export_id DESC,
                  creation_date ASC NULLS FIRST, post_id ASC NULLS FIRST, vote_type_id ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY id) AS copies
      FROM v WHERE id IS NOT NULL)
SELECT id, creation_date, post_id, vote_type_id, exported_at, copies FROM r WHERE rn = 1"""

VOTE_EXPORT_LATENESS = f"""WITH {_VOTES},
t AS (SELECT exported_at, {_TS} AS ts FROM v),
l AS (SELECT date_trunc('month', ts)::DATE AS creation_month,
             CAST(floor((epoch(exported_at) - epoch(ts)) / 86400) AS INTEGER) AS lag
      FROM t WHERE ts IS NOT NULL)
SELECT creation_month, count(*) AS vote_rows, count(*) FILTER (WHERE lag >= 30) AS late_rows,
       (count(*) FILTER (WHERE lag >= 30)) / count(*) AS late_share, max(lag) AS max_lag_days
FROM l GROUP BY creation_month"""

VOTE_POST_SKEW = f"""WITH {_VOTES},
c AS (SELECT post_id, count(*) AS votes FROM v WHERE post_id IS NOT NULL GROUP BY post_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY votes DESC, post_id ASC) AS INTEGER) AS rank, post_id, votes,
             CAST(votes / (SELECT count(*) FROM v WHERE post_id IS NOT NULL) AS DOUBLE) AS share FROM c)
SELECT rank, post_id, votes, share FROM r WHERE rank <= 20"""

CATALOG_TYPE_SUMMARY = f"""WITH {PRODUCT_PARSE},{TYPE_PARSE},
p AS (SELECT ptype AS type_id, count(*) AS product_rows, min(pprice) AS min_price, max(pprice) AS max_price,
             avg(pprice) AS mean_price FROM p_valid GROUP BY ptype),
t AS (SELECT tid AS type_id, count(*) AS type_lines FROM t_valid GROUP BY tid)
SELECT coalesce(p.type_id, t.type_id) AS type_id, coalesce(p.product_rows, 0) AS product_rows,
       p.min_price, p.max_price, p.mean_price, coalesce(t.type_lines, 0) AS type_lines
FROM p FULL JOIN t ON p.type_id = t.type_id"""

TYPE_ID_CONFLICTS = f"""WITH {TYPE_PARSE}
SELECT tid AS type_id, count(*) AS type_lines, count(DISTINCT tname) AS names,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM t_valid GROUP BY tid HAVING count(*) >= 2"""

VOTE_CORRECTIONS = f"""WITH {_VOTES}
SELECT id, count(DISTINCT (coalesce(creation_date, '<null>'), coalesce(post_id, '<null>'),
                           coalesce(vote_type_id, '<null>'),
                           creation_date IS NULL, post_id IS NULL, vote_type_id IS NULL)) AS versions,
       count(*) AS copies, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM v WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT (coalesce(creation_date, '<null>'), coalesce(post_id, '<null>'),
                       coalesce(vote_type_id, '<null>'),
                       creation_date IS NULL, post_id IS NULL, vote_type_id IS NULL)) >= 2"""

TYPE_NAME_COLLISIONS = f"""WITH {TYPE_PARSE}
SELECT tname AS type_name, count(DISTINCT tid) AS type_ids, count(*) AS type_lines,
       min(tid) AS min_type_id, max(tid) AS max_type_id
FROM t_valid GROUP BY tname HAVING count(DISTINCT tid) >= 2"""

PRODUCT_PRICE_HISTORY = f"""WITH {PRODUCT_PARSE},
fa AS (SELECT file, min(arrived_at) AS arrived FROM product_lines GROUP BY file),
v AS (SELECT p.line_id, p.pid, p.pprice, l.file, l.arrived_at, l.line_no, fa.arrived
      FROM p_valid p JOIN product_lines l ON p.line_id = l.line_id JOIN fa ON l.file = fa.file)
SELECT pid AS product_id,
       row_number() OVER (PARTITION BY pid ORDER BY arrived, file, line_no) AS version,
       line_id, file, arrived_at, pprice AS price,
       lag(pprice) OVER (PARTITION BY pid ORDER BY arrived, file, line_no) AS previous_price,
       pprice - lag(pprice) OVER (PARTITION BY pid ORDER BY arrived, file, line_no) AS price_change
FROM v"""

# Query name to its reference SQL.
BY_QUERY = {
    "header_filter": HEADER_FILTER,
    "typed_ingest": TYPED_INGEST,
    "type_ingest": TYPE_INGEST,
    "key_by_field": KEY_BY_FIELD,
    "extract_numeric": EXTRACT_NUMERIC,
    "report_lines": REPORT_LINES,
    "product_line_quarantine": PRODUCT_LINE_QUARANTINE,
    "type_line_quarantine": TYPE_LINE_QUARANTINE,
    "load_audit": LOAD_AUDIT,
    "duplicate_product_lines": DUPLICATE_PRODUCT_LINES,
    "conflicting_product_ids": CONFLICTING_PRODUCT_IDS,
    "join_right_outer": JOIN_RIGHT_OUTER,
    "join_full_outer": JOIN_FULL_OUTER,
    "join_left_outer": JOIN_LEFT_OUTER,
    "join_inner": JOIN_INNER,
    "join_using": JOIN_USING,
    "join_flatten": JOIN_FLATTEN,
    "orphan_products": ORPHAN_PRODUCTS,
    "unused_types": UNUSED_TYPES,
    "join_match_summary": JOIN_MATCH_SUMMARY,
    "join_key_skew": JOIN_KEY_SKEW,
    "approx_join_output_size": APPROX_JOIN_OUTPUT_SIZE,
    "catalog_join_job": CATALOG_JOIN_JOB,
    "catalog_full_join_job": CATALOG_FULL_JOIN_JOB,
    "current_reports_job": CURRENT_REPORTS_JOB,
    "global_mean": GLOBAL_MEAN,
    "scalar_broadcast": SCALAR_BROADCAST,
    "threshold_filter": THRESHOLD_FILTER,
    "price_screen_job": PRICE_SCREEN_JOB,
    "price_screen_per_type": PRICE_SCREEN_PER_TYPE,
    "record_conform": RECORD_CONFORM,
    "vote_conform_job": VOTE_CONFORM_JOB,
    "vote_timestamp_parse": VOTE_TIMESTAMP_PARSE,
    "vote_record_quarantine": VOTE_RECORD_QUARANTINE,
    "vote_typed_conform": VOTE_TYPED_CONFORM,
    "vote_dedup": VOTE_DEDUP,
    "vote_export_lateness": VOTE_EXPORT_LATENESS,
    "vote_post_skew": VOTE_POST_SKEW,
    "catalog_type_summary": CATALOG_TYPE_SUMMARY,
    "type_id_conflicts": TYPE_ID_CONFLICTS,
    "type_name_collisions": TYPE_NAME_COLLISIONS,
    "product_price_history": PRODUCT_PRICE_HISTORY,
    "vote_corrections": VOTE_CORRECTIONS,
}
