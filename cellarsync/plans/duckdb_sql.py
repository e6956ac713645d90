"""DuckDB statements that state what the jobs return.

Each constant is one SQL statement over the raw tables registered as views
under their own names (``erp_stock``, ``shop_posts``, ``product_links``,
``landed_files``, ``run_targets``).  They restate the reading rules and the
business rules in plain SQL, independently of the Spark plans, so tests can
compare every job with a second implementation.  Jobs whose answer is only
bounded (sketches) or depends on file layout have no statement here.
"""

from __future__ import annotations

# -- reading rules as SQL snippets -------------------------------------------------

ZS_TRIM = r"'^\p{Zs}+|\p{Zs}+$'"
WS_CLASS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"
WS_TRIM = f"'^{WS_CLASS}+|{WS_CLASS}+$'"
NUMBER_RE = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _t(c: str) -> str:
    """SQL TRIM of space separators, empty text as null."""
    return f"nullif(regexp_replace({c}, {ZS_TRIM}, '', 'g'), '')"


def _t_ws(c: str, tokens: tuple[str, ...] = ("",)) -> str:
    """Trim of all whitespace, listed tokens as null."""
    trimmed = f"regexp_replace({c}, {WS_TRIM}, '', 'g')"
    listed = ", ".join(f"'{x}'" for x in tokens)
    return f"CASE WHEN {trimmed} IN ({listed}) THEN NULL ELSE {trimmed} END"


def _t_py(c: str) -> str:
    """Trim of all whitespace; empty text and 'nan' in any case as null."""
    trimmed = f"regexp_replace({c}, {WS_TRIM}, '', 'g')"
    return f"CASE WHEN {trimmed} = '' OR lower({trimmed}) = 'nan' THEN NULL ELSE {trimmed} END"


def _num(text_sql: str) -> str:
    return f"CASE WHEN regexp_full_match({text_sql}, {NUMBER_RE}) THEN CAST({text_sql} AS DOUBLE) END"


def _whole(text_sql: str) -> str:
    return f"CAST(round({_num(text_sql)}) AS BIGINT)"


def _bad(c: str) -> str:
    return f"({_t(c)} IS NOT NULL AND NOT regexp_full_match({_t(c)}, {NUMBER_RE}))"


# -- shared stages -----------------------------------------------------------------

ERP_COLS = "product_id, onsale_web, price, stock_quantity, stock_status"
WEB_COLS = ("sku, post_title, post_status, post_type, total_sales, average_rating, rating_count, "
            "tax_status, tax_class, post_date, post_modified, post_name")

RANKED_STAGES = f"""
erp_typed AS (
  SELECT {_whole(_t('product_id'))} AS product_id, {_whole(_t('onsale_web'))} AS onsale_web,
         {_num(_t('price'))} AS price, {_whole(_t('stock_quantity'))} AS stock_quantity,
         {_t('stock_status')} AS stock_status, source_file, source_row, landed_at
  FROM erp_stock),
erp_cand AS (SELECT * FROM erp_typed WHERE product_id IS NOT NULL AND onsale_web IS NOT NULL
             AND price IS NOT NULL AND stock_quantity IS NOT NULL AND stock_status IS NOT NULL),
erp_clean AS (SELECT {ERP_COLS} FROM erp_cand
              QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file, source_row) = 1),
web_typed AS (
  SELECT {_t('sku')} AS sku, {_t('post_title')} AS post_title, {_t('post_status')} AS post_status,
         {_t('post_type')} AS post_type, {_whole(_t('total_sales'))} AS total_sales,
         {_num(_t('average_rating'))} AS average_rating, {_whole(_t('rating_count'))} AS rating_count,
         tax_status, tax_class, post_date, post_modified, post_name, source_file, source_row, landed_at
  FROM shop_posts),
web_cand AS (SELECT * FROM web_typed WHERE post_type = 'product' AND sku IS NOT NULL
              AND post_title IS NOT NULL AND total_sales IS NOT NULL),
web_clean AS (SELECT {WEB_COLS} FROM web_cand
              QUALIFY row_number() OVER (PARTITION BY sku ORDER BY CASE WHEN post_status = 'publish' THEN 0 ELSE 1 END,
                                         total_sales DESC, source_file, source_row) = 1),
links_typed AS (SELECT {_whole(_t('product_id'))} AS product_id, {_t('id_web')} AS id_web, source_file, source_row,
                       landed_at FROM product_links),
links_cand AS (SELECT * FROM links_typed WHERE product_id IS NOT NULL AND id_web IS NOT NULL),
links_clean AS (SELECT product_id, id_web FROM links_cand
                QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file, source_row) = 1),
valid_links AS (SELECT product_id, id_web FROM links_clean
                WHERE product_id IN (SELECT product_id FROM erp_clean) AND id_web IN (SELECT sku FROM web_clean)),
consolidated AS (SELECT e.product_id, e.onsale_web, e.price, e.stock_quantity, e.stock_status, l.id_web,
                        w.sku, w.post_title, w.post_status, w.post_type, w.total_sales, w.average_rating,
                        w.rating_count, w.tax_status, w.tax_class, w.post_date, w.post_modified, w.post_name
                 FROM erp_clean e JOIN links_clean l ON e.product_id = l.product_id
                 JOIN web_clean w ON l.id_web = w.sku),
revenue AS (SELECT product_id, sku, post_title, price AS unit_price, total_sales AS quantity,
                   price * total_sales AS revenue
            FROM consolidated WHERE price >= 0 AND total_sales >= 0),
stats AS (SELECT count(unit_price) AS n_prices, avg(unit_price) AS mean_price, stddev_pop(unit_price) AS std_price
          FROM revenue WHERE unit_price > 0),
quartiles AS (SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
              FROM revenue WHERE unit_price > 0),
scored AS (
  SELECT r.*, s.mean_price, s.std_price, q.q1, q.q3, q.q3 - q.q1 AS iqr,
         CASE WHEN s.std_price <> 0 THEN (r.unit_price - s.mean_price) / s.std_price END AS z_score,
         q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
  FROM revenue r CROSS JOIN stats s CROSS JOIN quartiles q),
segments AS (
  SELECT product_id, sku, post_title, unit_price, quantity, revenue, mean_price, std_price, q1, q3, iqr,
         z_score, upper_fence,
         CASE WHEN z_score > 2 AND unit_price > upper_fence THEN 'PREMIUM' ELSE 'ORDINAIRE' END AS segment
  FROM scored)"""

FIRST_SEEN_STAGES = f"""
fs_erp_typed AS (
  SELECT {_whole(_t_py('product_id'))} AS product_id, {_num(_t_py('onsale_web'))} AS onsale_web,
         {_num(_t_py('price'))} AS price, {_num(_t_py('stock_quantity'))} AS stock_quantity,
         {_t_py('stock_status')} AS stock_status, source_file, source_row FROM erp_stock),
fs_erp AS (SELECT * FROM fs_erp_typed
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file, source_row) = 1),
fs_erp_clean AS (SELECT * FROM fs_erp WHERE product_id IS NOT NULL AND onsale_web IS NOT NULL
                 AND price IS NOT NULL AND stock_quantity IS NOT NULL AND stock_status IS NOT NULL),
fs_web_typed AS (
  SELECT {_t_py('sku')} AS sku, {_t_py('post_title')} AS post_title, {_num(_t_py('total_sales'))} AS total_sales,
         {_t_py('post_type')} AS post_type, source_file, source_row FROM shop_posts),
fs_web AS (SELECT * FROM fs_web_typed WHERE post_type = 'product'
           QUALIFY row_number() OVER (PARTITION BY sku ORDER BY source_file, source_row) = 1),
fs_web_clean AS (SELECT * FROM fs_web WHERE sku IS NOT NULL AND post_title IS NOT NULL AND total_sales IS NOT NULL),
fs_links_typed AS (
  SELECT {_whole(_t_py('product_id'))} AS product_id, {_t_py('id_web')} AS id_web, source_file, source_row
  FROM product_links),
fs_links AS (SELECT * FROM fs_links_typed
             QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file, source_row) = 1),
fs_links_clean AS (SELECT * FROM fs_links WHERE product_id IS NOT NULL AND id_web IS NOT NULL),
fs_revenue AS (
  SELECT e.product_id, w.sku, w.post_title, e.price AS unit_price, w.total_sales AS quantity,
         e.price * w.total_sales AS revenue
  FROM fs_erp_clean e JOIN fs_links_clean l ON e.product_id = l.product_id JOIN fs_web_clean w ON l.id_web = w.sku
  WHERE e.price >= 0 AND w.total_sales >= 0),
fs_stats AS (SELECT avg(unit_price) AS mean_price, stddev_pop(unit_price) AS std_price,
                    quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
             FROM fs_revenue WHERE unit_price >= 0),
fs_scored AS (
  SELECT r.*, CASE WHEN s.std_price <> 0 THEN (r.unit_price - s.mean_price) / s.std_price END AS z_score,
         s.q3 + 1.5 * (s.q3 - s.q1) AS upper_fence, s.mean_price, s.std_price
  FROM fs_revenue r CROSS JOIN fs_stats s),
fs_segments AS (
  SELECT product_id, sku, post_title, unit_price, quantity, revenue, z_score,
         coalesce(z_score > 2, false) AS is_z_outlier, coalesce(unit_price > upper_fence, false) AS is_iqr_outlier,
         CASE WHEN coalesce(z_score > 2, false) AND coalesce(unit_price > upper_fence, false)
              THEN 'PREMIUM' ELSE 'ORDINAIRE' END AS segment, mean_price, std_price
  FROM fs_scored)"""

AUDITED_KEY_TOKENS = ("", "nan", "None", "<NA>")
AUDITED_STAGES = f"""
au_web AS (
  SELECT {_t_ws('sku', AUDITED_KEY_TOKENS)} AS sku, {_t_ws('post_title', AUDITED_KEY_TOKENS)} AS post_title,
         post_status, {_t_ws('post_type')} AS post_type, {_num(_t('total_sales'))} AS total_sales,
         source_file, source_row FROM shop_posts),
au_web_clean AS (SELECT * FROM au_web WHERE post_type = 'product' AND sku IS NOT NULL AND post_title IS NOT NULL
                 AND total_sales IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY sku ORDER BY CASE WHEN post_status = 'publish' THEN 0 ELSE 1 END,
                                            total_sales DESC, source_file, source_row) = 1),
au_revenue AS (
  SELECT e.product_id, w.sku, w.post_title, e.price AS unit_price, w.total_sales AS quantity,
         e.price * w.total_sales AS revenue
  FROM erp_clean e JOIN links_clean l ON e.product_id = l.product_id JOIN au_web_clean w ON l.id_web = w.sku),
au_stats AS (SELECT avg(unit_price) AS mean_price, stddev_samp(unit_price) AS std_price FROM au_revenue),
au_segments AS (
  SELECT r.*, s.mean_price, s.std_price,
         CASE WHEN s.std_price <> 0 THEN (r.unit_price - s.mean_price) / s.std_price END AS z_score
  FROM au_revenue r CROSS JOIN au_stats s),
au_final AS (SELECT product_id, sku, post_title, unit_price, quantity, revenue, mean_price, std_price, z_score,
                    CASE WHEN z_score > 2 THEN 'PREMIUM' ELSE 'ORDINAIRE' END AS segment FROM au_segments)"""

ALL_STAGES = "WITH " + RANKED_STAGES + "," + FIRST_SEEN_STAGES + "," + AUDITED_STAGES + "\n"
W = "WITH " + RANKED_STAGES + "\n"


def _checks(rows: list[tuple[str, str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS check_name, '{s}' AS severity, CAST(({expr}) AS BIGINT) AS observed, "
        f"({expr}) = 0 AS passed" for n, s, expr in rows)


ERP_CHECKS = [
    ("unique_product_id", "error", "SELECT count(*) FROM (SELECT product_id FROM erp_clean GROUP BY product_id HAVING count(*) > 1)"),
    ("null_price", "error", "SELECT count(*) FROM erp_clean WHERE price IS NULL"),
    ("negative_price", "warning", "SELECT count(*) FROM erp_clean WHERE price < 0"),
]
WEB_CHECKS = [
    ("unique_sku", "error", "SELECT count(*) FROM (SELECT sku FROM web_clean GROUP BY sku HAVING count(*) > 1)"),
    ("non_product", "error", "SELECT count(*) FROM web_clean WHERE post_type IS NOT NULL AND post_type <> 'product'"),
    ("null_sku", "error", "SELECT count(*) FROM web_clean WHERE sku IS NULL OR sku = ''"),
]
LINK_CHECKS = [
    ("unique_product_id", "error", "SELECT count(*) FROM (SELECT product_id FROM links_clean GROUP BY product_id HAVING count(*) > 1)"),
    ("null_keys", "error", "SELECT count(*) FROM links_clean WHERE product_id IS NULL OR id_web IS NULL OR id_web = ''"),
]
JOIN_CHECKS = [
    ("valid_without_erp", "error", "SELECT count(*) FROM valid_links WHERE product_id NOT IN (SELECT product_id FROM erp_clean)"),
    ("valid_without_web", "error", "SELECT count(*) FROM valid_links WHERE id_web NOT IN (SELECT sku FROM web_clean)"),
    ("row_count_equal", "error", "SELECT abs((SELECT count(*) FROM consolidated) - (SELECT count(*) FROM valid_links))"),
]
SCORE_CHECKS = [
    ("negative_revenue", "error", "SELECT count(*) FROM revenue WHERE revenue < 0"),
    ("segments_complete", "error",
     "SELECT abs((SELECT count(*) FROM revenue) - (SELECT count(*) FROM segments WHERE segment IN ('PREMIUM', 'ORDINAIRE')))"),
    ("premium_rule", "error",
     "SELECT count(*) FROM segments WHERE segment = 'PREMIUM' AND NOT coalesce(z_score > 2 AND unit_price > upper_fence, false)"),
]

CLEAN_ERP = W + "SELECT * FROM erp_clean"
CLEAN_WEB = W + "SELECT * FROM web_clean"
CLEAN_LINKS = W + "SELECT * FROM links_clean"
VALID_LINKS = W + "SELECT * FROM valid_links"
CONSOLIDATE_CATALOG = W + "SELECT * FROM consolidated"
PRODUCT_REVENUE = W + "SELECT * FROM revenue"
TOTAL_REVENUE = W + "SELECT count(*) AS rows_used, coalesce(sum(revenue), 0.0) AS total_revenue FROM revenue"
PRICE_STATS = W + "SELECT * FROM stats"
PRICE_QUARTILES = W + ("SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, "
                       "q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles")
PRICE_ZSCORES = W + "SELECT product_id, unit_price, z_score, coalesce(z_score > 2, false) AS is_z_outlier FROM scored"
IQR_OUTLIERS = W + ("SELECT product_id, unit_price, upper_fence, coalesce(unit_price > upper_fence, false) "
                    "AS is_iqr_outlier FROM scored")
PRICE_SEGMENTS = W + "SELECT * FROM segments"
SEGMENT_METRICS = W + """SELECT count(*) AS total_count, count_if(segment = 'PREMIUM') AS premium_count,
  count_if(segment = 'ORDINAIRE') AS ordinary_count, count_if(z_score > 2) AS z_outlier_count,
  count_if(unit_price > upper_fence) AS iqr_outlier_count,
  (SELECT round(mean_price, 4) FROM stats) AS mean_price, (SELECT round(std_price, 4) FROM stats) AS std_price
FROM segments"""
ORPHAN_LINK_ROWS = W + """SELECT product_id, id_web, missing_erp, missing_web FROM (
  SELECT product_id, id_web, product_id NOT IN (SELECT product_id FROM erp_clean) AS missing_erp,
         id_web NOT IN (SELECT sku FROM web_clean) AS missing_web FROM links_clean)
WHERE missing_erp OR missing_web"""
ORPHAN_LINK_KEYS = W + """SELECT 'erp' AS side, CAST(product_id AS VARCHAR) AS link_key FROM (
  SELECT DISTINCT product_id FROM links_clean WHERE product_id NOT IN (SELECT product_id FROM erp_clean))
UNION ALL
SELECT 'web', id_web FROM (SELECT DISTINCT id_web FROM links_clean WHERE id_web NOT IN (SELECT sku FROM web_clean))"""
JOIN_COVERAGE = W + """, k AS (
  SELECT (SELECT count(DISTINCT product_id) FROM links_clean WHERE product_id NOT IN (SELECT product_id FROM erp_clean)) AS bad_join_erp,
         (SELECT count(DISTINCT id_web) FROM links_clean WHERE id_web NOT IN (SELECT sku FROM web_clean)) AS bad_join_web,
         (SELECT count(*) FROM links_clean) AS link_rows)
SELECT bad_join_erp, bad_join_web, link_rows,
       CASE WHEN link_rows = 0 THEN 0.0 ELSE round(100.0 * bad_join_web / link_rows, 2) END AS pct_bad_web,
       bad_join_erp = 0 AND CASE WHEN link_rows = 0 THEN 0.0 ELSE round(100.0 * bad_join_web / link_rows, 2) END <= 5
         AS passed
FROM k""".replace(W + ", k AS", W.rstrip() + ",\nk AS", 1)
ERP_QUALITY_CHECKS = W + _checks(ERP_CHECKS)
WEB_QUALITY_CHECKS = W + _checks(WEB_CHECKS)
LINK_QUALITY_CHECKS = W + _checks(LINK_CHECKS)
JOIN_QUALITY_CHECKS = W + _checks(JOIN_CHECKS)
SCORE_QUALITY_CHECKS = W + _checks(SCORE_CHECKS)
QUALITY_GATE_REPORT = W + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, * FROM ({_checks(rows)})"
    for stage, rows in (("erp", ERP_CHECKS), ("web", WEB_CHECKS), ("links", LINK_CHECKS),
                        ("join", JOIN_CHECKS), ("scores", SCORE_CHECKS)))

NEGATIVE_REVENUE_PRODUCTS = W + ("SELECT product_id, sku, price, total_sales, price * total_sales AS revenue "
                                 "FROM consolidated WHERE price < 0 OR total_sales < 0")
NEGATIVE_VALUE_COUNTS = W + """SELECT (SELECT count_if(price < 0) FROM erp_clean) AS negative_price,
  (SELECT count_if(stock_quantity < 0) FROM erp_clean) AS negative_stock,
  (SELECT count_if(total_sales < 0) FROM web_clean) AS negative_sales"""
REVENUE_RANKING = W + """SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
  product_id, sku, post_title, unit_price, quantity, revenue FROM revenue"""
TOP_REVENUE_PRODUCTS = W + """SELECT revenue_rank, product_id, sku, post_title, revenue FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank, * FROM revenue)
WHERE revenue_rank <= 100"""
REVENUE_BY_PRODUCT_GROUPED = W + """SELECT product_id, post_title, arg_min(unit_price, (product_id, sku)) AS unit_price,
  sum(quantity) AS quantity, sum(revenue) AS revenue
FROM revenue WHERE product_id IS NOT NULL AND post_title IS NOT NULL GROUP BY product_id, post_title"""
REVENUE_BY_SEGMENT = W + """SELECT segment, count(*) AS products, sum(quantity) AS quantity, sum(revenue) AS revenue,
  CASE WHEN (SELECT sum(revenue) FROM segments) <> 0 THEN sum(revenue) / (SELECT sum(revenue) FROM segments) END
    AS revenue_share,
  avg(unit_price) AS mean_unit_price
FROM segments GROUP BY segment"""
RUN_SUMMARY = W + """SELECT (SELECT count(*) FROM erp_clean) AS clean_erp_rows, (SELECT count(*) FROM web_clean) AS clean_web_rows,
  (SELECT count(*) FROM valid_links) AS valid_link_rows, (SELECT count(*) FROM consolidated) AS consolidated_rows,
  (SELECT coalesce(sum(revenue), 0.0) FROM revenue) AS total_revenue,
  (SELECT count_if(segment = 'PREMIUM') FROM segments) AS premium_count,
  (SELECT count_if(segment = 'ORDINAIRE') FROM segments) AS ordinary_count"""
EXPECTED_VS_ACTUAL = W + """, actual AS (
  SELECT 'erp_after_dedup' AS metric, CAST((SELECT count(*) FROM erp_clean) AS DOUBLE) AS actual
  UNION ALL SELECT 'liaison_after_dedup', (SELECT count(*) FROM links_clean)
  UNION ALL SELECT 'web_after_cleaning', (SELECT count(*) FROM web_cand)
  UNION ALL SELECT 'web_after_dedup', (SELECT count(*) FROM web_clean)
  UNION ALL SELECT 'merged_rows', (SELECT count(*) FROM consolidated)
  UNION ALL SELECT 'ca_total', (SELECT round(coalesce(sum(revenue), 0.0), 2) FROM revenue)
  UNION ALL SELECT 'premium_count', (SELECT count_if(segment = 'PREMIUM') FROM segments)
  UNION ALL SELECT 'ordinary_count', (SELECT count_if(segment = 'ORDINAIRE') FROM segments))
SELECT t.metric, CAST(t.expected AS DOUBLE) AS expected, a.actual, a.actual - t.expected AS difference,
  CASE WHEN a.actual - t.expected IS NULL THEN NULL ELSE a.actual - t.expected = 0 END AS matches
FROM run_targets t LEFT JOIN actual a ON t.metric = a.metric"""
UNMATCHED_ERP_PRODUCTS = W + """SELECT e.product_id, CASE WHEN l.id_web IS NULL THEN 'no_link' ELSE 'unknown_sku' END AS reason,
  l.id_web, e.price, e.stock_quantity
FROM erp_clean e LEFT JOIN links_clean l ON e.product_id = l.product_id
WHERE e.product_id NOT IN (SELECT product_id FROM valid_links)"""
UNLINKED_WEB_PRODUCTS = W + """SELECT sku, post_title, post_status, total_sales FROM web_clean
WHERE sku NOT IN (SELECT id_web FROM links_clean)"""
SHARED_SKU_LINKS = W + """SELECT v.id_web, count(*) AS products, list(v.product_id ORDER BY v.product_id) AS product_ids,
  any_value(w.total_sales) AS quantity, sum(r.revenue) AS revenue_counted
FROM valid_links v LEFT JOIN revenue r ON v.product_id = r.product_id LEFT JOIN web_clean w ON w.sku = v.id_web
GROUP BY v.id_web HAVING count(*) >= 2"""
KEY_PRESENCE_MATRIX = W + """SELECT 'product_id' AS key_space, l IS NOT NULL AS in_left, r IS NOT NULL AS in_right, count(*) AS keys
FROM (SELECT DISTINCT product_id AS l FROM erp_clean) a FULL JOIN (SELECT DISTINCT product_id AS r FROM links_clean) b ON a.l = b.r
GROUP BY ALL
UNION ALL
SELECT 'sku', l IS NOT NULL, r IS NOT NULL, count(*)
FROM (SELECT DISTINCT id_web AS l FROM links_clean) a FULL JOIN (SELECT DISTINCT sku AS r FROM web_clean) b ON a.l = b.r
GROUP BY ALL"""
DUPLICATE_SURVIVOR_AUDIT = W + """SELECT 'erp' AS source, CAST(product_id AS VARCHAR) AS key_value, count(*) AS candidates,
  arg_min(source_file, (source_file, source_row)) AS survivor_file, arg_min(source_row, (source_file, source_row)) AS survivor_row
FROM erp_cand GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'web', sku, count(*),
  arg_min(source_file, (CASE WHEN post_status = 'publish' THEN 0 ELSE 1 END, -total_sales, source_file, source_row)),
  arg_min(source_row, (CASE WHEN post_status = 'publish' THEN 0 ELSE 1 END, -total_sales, source_file, source_row))
FROM web_cand GROUP BY sku HAVING count(*) >= 2
UNION ALL
SELECT 'links', CAST(product_id AS VARCHAR), count(*),
  arg_min(source_file, (source_file, source_row)), arg_min(source_row, (source_file, source_row))
FROM (SELECT DISTINCT * FROM links_cand) GROUP BY product_id HAVING count(*) >= 2"""

RAW_DUPLICATE_ROWS = """
SELECT 'erp' AS source,
  (SELECT count(*) - count(DISTINCT {'k': product_id}) FROM erp_stock) AS key_surplus,
  (SELECT count(*) - count(DISTINCT {'a': product_id, 'b': onsale_web, 'c': price, 'd': stock_quantity, 'e': stock_status})
   FROM erp_stock) AS row_surplus
UNION ALL
SELECT 'shop',
  (SELECT count(*) - count(DISTINCT {'k': sku}) FROM shop_posts WHERE post_type = 'product'),
  (SELECT count(*) FROM shop_posts) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (shop_line_id, source_file, source_row, landed_at) FROM shop_posts))
UNION ALL
SELECT 'links',
  (SELECT count(*) - count(DISTINCT {'k': product_id}) FROM product_links),
  (SELECT count(*) - count(DISTINCT {'a': product_id, 'b': id_web}) FROM product_links)"""
DUPLICATE_KEYS = """
SELECT 'erp' AS source, (SELECT count(*) FROM (SELECT product_id FROM erp_stock GROUP BY product_id HAVING count(*) > 1)) AS duplicated_keys
UNION ALL SELECT 'shop', (SELECT count(*) FROM (SELECT sku FROM shop_posts WHERE post_type = 'product' GROUP BY sku HAVING count(*) > 1))
UNION ALL SELECT 'links', (SELECT count(*) FROM (SELECT product_id FROM product_links GROUP BY product_id HAVING count(*) > 1))"""

ERP_BUSINESS = ["product_id", "onsale_web", "price", "stock_quantity", "stock_status"]
SHOP_BUSINESS = ["post_id", "post_author", "post_date", "post_date_gmt", "post_content", "post_title", "post_excerpt",
                 "post_status", "comment_status", "ping_status", "post_password", "post_name", "post_modified",
                 "post_modified_gmt", "post_parent", "guid", "menu_order", "post_type", "post_mime_type",
                 "comment_count", "sku", "virtual", "downloadable", "rating_count", "average_rating", "total_sales",
                 "tax_status", "tax_class"]
LINK_BUSINESS = ["product_id", "id_web"]


def _missing(source: str, table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{source}' AS source, '{c}' AS column_name, count_if({c} IS NULL) AS null_cells, "
        f"count_if({c} IS NULL) / count(*) AS null_share FROM {table}" for c in cols)


MISSING_VALUE_PROFILE = ("SELECT * FROM (" + _missing("erp", "erp_stock", ERP_BUSINESS) + "\nUNION ALL\n"
                         + _missing("shop", "shop_posts", SHOP_BUSINESS) + "\nUNION ALL\n"
                         + _missing("links", "product_links", LINK_BUSINESS) + ") WHERE null_cells > 0")

NUMERIC = [("erp", "erp_stock", ["product_id", "onsale_web", "price", "stock_quantity"]),
           ("shop", "shop_posts", ["total_sales", "rating_count", "average_rating"]),
           ("links", "product_links", ["product_id"])]

BAD_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, '{c}' AS column_name, source_file, source_row, {c} AS raw_value FROM {t} WHERE {_bad(c)}"
    for s, t, cols in NUMERIC for c in cols)
BAD_VALUE_SAMPLES = f"""SELECT source, column_name, sample_rank, source_file, source_row, raw_value FROM (
  SELECT *, row_number() OVER (PARTITION BY source, column_name ORDER BY source_file, source_row) AS sample_rank
  FROM ({BAD_CELLS})) WHERE sample_rank <= 10"""
COERCION_REPORT = "WITH samples AS (" + BAD_VALUE_SAMPLES + """),
s AS (SELECT source, column_name, list(raw_value ORDER BY sample_rank) AS samples FROM samples GROUP BY ALL),
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, '{c}' AS column_name, count_if({_t(c)} IS NOT NULL) AS present, count_if({_bad(c)}) AS failed FROM {t}"
    for s, t, cols in NUMERIC for c in cols) + """)
SELECT c.source, c.column_name, c.present, c.failed, coalesce(s.samples, []) AS samples
FROM c LEFT JOIN s ON c.source = s.source AND c.column_name = s.column_name"""

INVALID_FLAGS = f""", invalid AS (
  SELECT 'erp' AS source, source_file, NOT (product_id IS NOT NULL AND onsale_web IS NOT NULL AND price IS NOT NULL
         AND stock_quantity IS NOT NULL AND stock_status IS NOT NULL) AS invalid FROM erp_typed
  UNION ALL
  SELECT 'shop', source_file, post_type = 'product' AND (sku IS NULL OR post_title IS NULL OR total_sales IS NULL) FROM web_typed
  UNION ALL
  SELECT 'links', source_file, product_id IS NULL OR id_web IS NULL FROM links_typed)"""
INVALID_ROW_COUNTS = W.rstrip() + INVALID_FLAGS + """
SELECT source, count_if(invalid) AS invalid_rows FROM invalid GROUP BY source
UNION ALL SELECT 'revenue', count_if(price < 0 OR total_sales < 0) FROM consolidated"""
SOURCE_FILE_QUALITY = W.rstrip() + INVALID_FLAGS + """,
per_file AS (SELECT source, source_file, count(*) AS data_rows, count_if(invalid) AS invalid_rows FROM invalid GROUP BY ALL)
SELECT f.file_name, f.source, f.landed_at AT TIME ZONE 'UTC' AS landed_at, coalesce(p.data_rows, 0) AS data_rows, coalesce(p.invalid_rows, 0) AS invalid_rows,
  CASE WHEN coalesce(p.data_rows, 0) > 0 THEN p.invalid_rows / p.data_rows END AS invalid_share
FROM landed_files f LEFT JOIN per_file p ON f.file_name = p.source_file AND f.source = p.source"""
VALIDATE_INPUTS = """WITH per_file AS (
  SELECT 'erp' AS source, source_file, count(*) AS n FROM erp_stock GROUP BY ALL
  UNION ALL SELECT 'shop', source_file, count(*) FROM shop_posts GROUP BY ALL
  UNION ALL SELECT 'links', source_file, count(*) FROM product_links GROUP BY ALL),
req AS (SELECT f.file_name, list_filter(CASE f.source
          WHEN 'erp' THEN ['product_id', 'onsale_web', 'price', 'stock_quantity', 'stock_status']
          WHEN 'shop' THEN ['sku', 'post_title', 'post_type', 'total_sales']
          WHEN 'links' THEN ['product_id', 'id_web'] ELSE [] END, lambda c: NOT list_contains(f.header, c)) AS missing_columns
        FROM landed_files f)
SELECT f.file_name, f.source, coalesce(p.n, 0) AS data_rows, len(f.header) AS header_columns, r.missing_columns,
  coalesce(p.n, 0) > 0 AND len(r.missing_columns) = 0 AS accepted
FROM landed_files f LEFT JOIN per_file p ON f.file_name = p.source_file AND f.source = p.source
JOIN req r ON r.file_name = f.file_name"""
INPUT_MANIFEST = ("SELECT 'erp' AS source, count(*) AS rows, 5 AS columns, "
                  + "[" + ", ".join(f"'{c}'" for c in ERP_BUSINESS) + "] AS column_names FROM erp_stock\n"
                  + "UNION ALL SELECT 'shop', count(*), 28, [" + ", ".join(f"'{c}'" for c in SHOP_BUSINESS)
                  + "] FROM shop_posts\nUNION ALL SELECT 'links', count(*), 2, ['product_id', 'id_web'] FROM product_links")
DISTINCT_ROWS = ("SELECT DISTINCT source_file, source_row, landed_at AT TIME ZONE 'UTC' AS landed_at, product_id, id_web "
                 "FROM product_links")
CLEANING_METRICS = W + """SELECT 'erp' AS stage, 'raw_rows' AS metric, (SELECT count(*) FROM erp_stock) AS value
UNION ALL SELECT 'erp', 'clean_rows', (SELECT count(*) FROM erp_clean)
UNION ALL SELECT 'erp', 'duplicates_remaining', (SELECT count(*) - count(DISTINCT product_id) FROM erp_clean)
UNION ALL SELECT 'erp', 'null_critical', (SELECT count_if(product_id IS NULL) + count_if(onsale_web IS NULL) + count_if(price IS NULL)
  + count_if(stock_quantity IS NULL) + count_if(stock_status IS NULL) FROM erp_clean)
UNION ALL SELECT 'erp', 'negative_price', (SELECT count_if(price < 0) FROM erp_clean)
UNION ALL SELECT 'erp', 'negative_stock', (SELECT count_if(stock_quantity < 0) FROM erp_clean)
UNION ALL SELECT 'web', 'raw_rows', (SELECT count(*) FROM shop_posts)
UNION ALL SELECT 'web', 'products_rows_after_filter', (SELECT count(*) FROM web_cand)
UNION ALL SELECT 'web', 'clean_rows_after_dedup', (SELECT count(*) FROM web_clean)
UNION ALL SELECT 'web', 'duplicates_remaining', (SELECT count(*) - count(DISTINCT sku) FROM web_clean)
UNION ALL SELECT 'web', 'sku_null_or_empty', (SELECT count_if(sku IS NULL) FROM web_typed)
UNION ALL SELECT 'web', 'non_product_rows_after_clean', (SELECT count_if(post_type IS NULL OR post_type <> 'product') FROM web_clean)
UNION ALL SELECT 'links', 'raw_rows', (SELECT count(*) FROM product_links)
UNION ALL SELECT 'links', 'clean_rows', (SELECT count(*) FROM links_clean)
UNION ALL SELECT 'links', 'duplicates_remaining', (SELECT count(*) - count(DISTINCT product_id) FROM links_clean)
UNION ALL SELECT 'links', 'null_keys', (SELECT count_if(product_id IS NULL) + count_if(id_web IS NULL) FROM links_clean)
UNION ALL SELECT 'join', 'valid_rows', (SELECT count(*) FROM valid_links)
UNION ALL SELECT 'join', 'rows_final', (SELECT count(*) FROM consolidated)
UNION ALL SELECT 'join', 'columns', 18"""
AUDIT_METRICS_ROUNDTRIP = CLEANING_METRICS
STAGE_TABLES_REPLACE = W + """SELECT 'erp_clean' AS stage, (SELECT count(*) FROM erp_clean) AS rows
UNION ALL SELECT 'web_clean', (SELECT count(*) FROM web_clean)
UNION ALL SELECT 'links_clean', (SELECT count(*) FROM links_clean)
UNION ALL SELECT 'valid_links', (SELECT count(*) FROM valid_links)
UNION ALL SELECT 'consolidated', (SELECT count(*) FROM consolidated)
UNION ALL SELECT 'revenue', (SELECT count(*) FROM revenue)
UNION ALL SELECT 'scores', (SELECT count(*) FROM segments)"""
EXPORT_RESULTS = W + """SELECT 'consolidated' AS output, (SELECT count(*) FROM consolidated) AS rows
UNION ALL SELECT 'revenue', (SELECT count(*) FROM revenue)
UNION ALL SELECT 'premium', (SELECT count_if(segment = 'PREMIUM') FROM segments)
UNION ALL SELECT 'ordinary', (SELECT count_if(segment = 'ORDINAIRE') FROM segments)"""
EXPORT_SEGMENT_CSVS = W + """SELECT 'PREMIUM' AS segment, count_if(segment = 'PREMIUM') AS rows_written FROM segments
UNION ALL SELECT 'ORDINAIRE', count_if(segment = 'ORDINAIRE') FROM segments"""
INGEST_RAW_EXTRACTS = """SELECT 'erp' AS source, source_file, source_row, row_number() OVER (ORDER BY source_file, source_row) AS row_ordinal FROM erp_stock
UNION ALL SELECT 'shop', source_file, source_row, row_number() OVER (ORDER BY source_file, source_row) FROM shop_posts
UNION ALL SELECT 'links', source_file, source_row, row_number() OVER (ORDER BY source_file, source_row) FROM product_links"""

AUDITED_SEGMENTS = "WITH " + RANKED_STAGES + "," + AUDITED_STAGES + "\nSELECT * FROM au_final"
FIRST_SEEN_SEGMENTS = ("WITH " + RANKED_STAGES + "," + FIRST_SEEN_STAGES +
                       "\nSELECT product_id, sku, post_title, unit_price, quantity, revenue, z_score, is_z_outlier, "
                       "is_iqr_outlier, segment FROM fs_segments")
CROSS_PROFILE_SUMMARY = ALL_STAGES + """SELECT 'ranked' AS profile, count(*) AS revenue_rows, coalesce(sum(revenue), 0.0) AS total_revenue,
  count_if(segment = 'PREMIUM') AS premium_count, (SELECT mean_price FROM stats) AS mean_price, (SELECT std_price FROM stats) AS std_price
FROM segments
UNION ALL SELECT 'first_seen', count(*), coalesce(sum(revenue), 0.0), count_if(segment = 'PREMIUM'),
  (SELECT mean_price FROM fs_stats), (SELECT std_price FROM fs_stats) FROM fs_segments
UNION ALL SELECT 'audited', count(*), coalesce(sum(revenue), 0.0), count_if(segment = 'PREMIUM'),
  (SELECT mean_price FROM au_stats), (SELECT std_price FROM au_stats) FROM au_final"""
PROFILE_DISAGREEMENTS = ALL_STAGES + """SELECT coalesce(r.product_id, f.product_id, a.product_id) AS product_id,
  r.segment AS segment_ranked, f.segment AS segment_first_seen, a.segment AS segment_audited
FROM segments r FULL JOIN fs_segments f ON r.product_id = f.product_id
FULL JOIN au_final a ON coalesce(r.product_id, f.product_id) = a.product_id
WHERE NOT (r.segment IS NOT DISTINCT FROM f.segment AND f.segment IS NOT DISTINCT FROM a.segment)"""

HEAVY_HITTER_SKUS = f"""WITH s AS (SELECT {_t('sku')} AS sku FROM shop_posts), n AS (SELECT count(*) AS n FROM s)
SELECT sku, count(*) AS est_rows FROM s WHERE sku IS NOT NULL GROUP BY sku
HAVING count(*) >= 0.01 * (SELECT n FROM n)"""


STREAM_CLEAN_ERP = CLEAN_ERP
STREAM_CLEAN_WEB = CLEAN_WEB
STREAM_ORPHAN_LINK_ROWS = ORPHAN_LINK_ROWS
STREAM_TOTAL_REVENUE = TOTAL_REVENUE
STREAM_LANDING_METRICS = W.rstrip() + """, flags AS (
  SELECT 'erp' AS source, landed_at, NOT (product_id IS NOT NULL AND onsale_web IS NOT NULL AND price IS NOT NULL
         AND stock_quantity IS NOT NULL AND stock_status IS NOT NULL) AS invalid FROM erp_typed
  UNION ALL
  SELECT 'shop', landed_at, post_type = 'product' AND (sku IS NULL OR post_title IS NULL OR total_sales IS NULL) FROM web_typed
  UNION ALL
  SELECT 'links', landed_at, product_id IS NULL OR id_web IS NULL FROM links_typed)
SELECT source, CAST(date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
  count(*) AS rows, count_if(invalid) AS invalid_rows
FROM flags GROUP BY ALL"""

PRICE_BAND_REVENUE = W + """SELECT band, lower_price, upper_price, count(*) AS products, sum(quantity) AS quantity,
  sum(revenue) AS revenue,
  CASE WHEN (SELECT sum(revenue) FROM revenue) <> 0 THEN sum(revenue) / (SELECT sum(revenue) FROM revenue) END
    AS revenue_share
FROM (SELECT r.*, b.band, b.lower_price, b.upper_price FROM revenue r JOIN (VALUES
    ('under_10', 0.0, 10.0), ('10_to_20', 10.0, 20.0), ('20_to_50', 20.0, 50.0), ('50_to_100', 50.0, 100.0),
    ('100_and_over', 100.0, NULL)) b(band, lower_price, upper_price)
  ON r.unit_price >= b.lower_price AND (b.upper_price IS NULL OR r.unit_price < b.upper_price))
GROUP BY band, lower_price, upper_price"""
STOCK_VALUE_BY_STATUS = W + """SELECT stock_status, count(*) AS products, sum(greatest(stock_quantity, 0)) AS units_in_stock,
  sum(CASE WHEN price > 0 THEN price * greatest(stock_quantity, 0) ELSE 0.0 END) AS stock_value,
  count_if(stock_quantity < 0) AS negative_stock_products
FROM erp_clean GROUP BY stock_status"""
STATUS_MISMATCH_PRODUCTS = W + """SELECT product_id, sku, stock_status, stock_quantity, onsale_web, post_status,
  'published_out_of_stock' AS mismatch FROM consolidated
WHERE post_status = 'publish' AND (stock_status = 'outofstock' OR stock_quantity <= 0)
UNION ALL
SELECT product_id, sku, stock_status, stock_quantity, onsale_web, post_status, 'on_sale_not_published'
FROM consolidated WHERE onsale_web = 1 AND NOT coalesce(post_status = 'publish', false)"""


def _loose(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, {WS_TRIM}, '', 'g'), '\\.0$', '')"


LINK_KEY_REPAIRS = W + f"""SELECT l.product_id, l.id_web, w.sku AS matching_sku,
  CASE WHEN (regexp_replace(l.id_web, {WS_TRIM}, '', 'g') <> l.id_web OR regexp_replace(w.sku, {WS_TRIM}, '', 'g') <> w.sku)
        AND (regexp_matches(l.id_web, '\\.0\\s*$') OR regexp_matches(w.sku, '\\.0\\s*$')) THEN 'whitespace_and_decimal'
       WHEN regexp_replace(l.id_web, {WS_TRIM}, '', 'g') <> l.id_web OR regexp_replace(w.sku, {WS_TRIM}, '', 'g') <> w.sku
         THEN 'whitespace'
       ELSE 'trailing_decimal' END AS repair
FROM links_clean l JOIN (SELECT DISTINCT sku FROM web_clean) w ON {_loose('l.id_web')} = {_loose('w.sku')}
WHERE l.id_web NOT IN (SELECT sku FROM web_clean)"""

CORE_REVENUE_PRODUCTS = W.rstrip() + """, ranked AS (
  SELECT row_number() OVER o AS revenue_rank, product_id, revenue, sum(CAST(revenue AS DECIMAL(38,10))) OVER o AS upto,
         (SELECT sum(CAST(revenue AS DECIMAL(38,10))) FROM revenue) AS total
  FROM revenue WINDOW o AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT revenue_rank, product_id, revenue, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM ranked WHERE CAST(upto - CAST(revenue AS DECIMAL(38,10)) AS DOUBLE) < 0.8 * CAST(total AS DOUBLE)"""
LINK_CHANGES_BETWEEN_RUNS = "WITH " + ", ".join(
    f"{side} AS (SELECT DISTINCT {_whole(_t('product_id'))} AS product_id, {_t('id_web')} AS id_web FROM {table} "
    f"WHERE {_whole(_t('product_id'))} IS NOT NULL AND {_t('id_web')} IS NOT NULL)"
    for side, table in (("before", "previous_links"), ("after", "product_links"))) + """, lists AS (
  SELECT product_id, coalesce(list(id_web ORDER BY id_web) FILTER (old), []) AS removed_ids,
         coalesce(list(id_web ORDER BY id_web) FILTER (NOT old), []) AS added_ids
  FROM (SELECT *, true AS old FROM (FROM before EXCEPT FROM after) UNION ALL SELECT *, false FROM (FROM after EXCEPT FROM before))
  GROUP BY product_id)
SELECT product_id, CASE WHEN len(removed_ids) = 0 THEN 'added' WHEN len(added_ids) = 0 THEN 'removed' ELSE 're-pointed' END AS change,
  removed_ids, added_ids FROM lists"""


def _rejected(source: str, typed: str, required: list[str], key: str, order: str, listed: str = "true") -> str:
    nulls = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in required)
    return f"""SELECT '{source}' AS source, source_file, source_row,
  CASE WHEN NOT listed THEN 'not_product' WHEN len(bad) > 0 THEN 'invalid' ELSE 'duplicate' END AS reason,
  CASE WHEN listed THEN bad ELSE [] END AS bad_columns
FROM (SELECT *, row_number() OVER (PARTITION BY listed AND len(bad) = 0, {key} ORDER BY {order}) AS n
      FROM (SELECT DISTINCT source_file, source_row, landed_at, {key}, {order}, coalesce({listed}, false) AS listed,
                   list_filter([{nulls}], lambda c: c IS NOT NULL) AS bad FROM {typed}))
WHERE NOT listed OR len(bad) > 0 OR n > 1"""


QUARANTINE_REJECTED_ROWS = W + "\nUNION ALL\n".join([
    _rejected("erp", "erp_typed", ERP_BUSINESS, "product_id", "source_file, source_row"),
    _rejected("shop", "(SELECT *, CASE WHEN post_status = 'publish' THEN 0 ELSE 1 END AS hidden, -total_sales AS fewest FROM web_typed)",
              ["sku", "post_title", "total_sales"], "sku", "hidden, fewest, source_file, source_row", "post_type = 'product'"),
    _rejected("links", "links_typed", LINK_BUSINESS, "product_id", "source_file, source_row")])

AUDITED_GATE_REPORT = ("WITH " + RANKED_STAGES + "," + AUDITED_STAGES + ", accepted AS (" + VALIDATE_INPUTS + """),
sound AS (SELECT * FROM links_clean WHERE product_id IN (SELECT product_id FROM erp_clean) AND id_web IN (SELECT sku FROM au_web_clean)),
gates(check_name, observed, lowest, highest) AS (
  SELECT 'inputs', 3 - (SELECT count(DISTINCT source) FROM accepted WHERE accepted), 0, 0
  UNION ALL SELECT 'duplicate_keys', (SELECT count(*) - count(DISTINCT product_id) FROM erp_clean)
    + (SELECT count(*) - count(DISTINCT sku) FROM au_web_clean) + (SELECT count(*) - count(DISTINCT product_id) FROM links_clean), 0, 0
  UNION ALL SELECT 'missing_values', 0, 0, 0
  UNION ALL SELECT 'erp_orphans', (SELECT count(*) FROM links_clean WHERE product_id NOT IN (SELECT product_id FROM erp_clean)), 0, 0
  UNION ALL SELECT 'web_orphan_pct', (SELECT coalesce(round(100.0 * count(DISTINCT id_web) FILTER (
      id_web NOT IN (SELECT sku FROM au_web_clean)) / nullif(count(*), 0), 2), 0) FROM links_clean), 0, 5
  UNION ALL SELECT 'valid_links', (SELECT count(*) FROM sound), 1, 1e300
  UNION ALL SELECT 'joined_rows', (SELECT count(*) FROM au_revenue), 1, 1e300
  UNION ALL SELECT 'revenue_rows', (SELECT count(*) FROM au_revenue), 1, 1e300
  UNION ALL SELECT 'negative_revenue', (SELECT count(*) FROM au_revenue WHERE revenue < 0), 0, 0
  UNION ALL SELECT 'std_price', (SELECT std_price FROM au_stats), 1e-300, 1e300
  UNION ALL SELECT 'segments_complete', 0, 0, 0)
SELECT check_name, CAST(observed AS DOUBLE) AS observed, coalesce(observed BETWEEN lowest AND highest, false) AS passed FROM gates""")
PUBLISH_AUDITED_RUN = "WITH " + RANKED_STAGES + "," + AUDITED_STAGES + """
SELECT 'consolidated' AS output, (SELECT count(*) FROM au_revenue) AS rows
UNION ALL SELECT 'revenue', (SELECT count(*) FROM au_revenue)
UNION ALL SELECT 'premium', (SELECT count_if(segment = 'PREMIUM') FROM au_final)
UNION ALL SELECT 'ordinary', (SELECT count_if(segment = 'ORDINAIRE') FROM au_final)
UNION ALL SELECT 'dashboard', (SELECT count(*) FROM run_targets)
UNION ALL SELECT 'summary', 1"""


# -- prices over time ----------------------------------------------------------------

PRICE_PERIODS = """,
landings AS (SELECT product_id, landed_at, price FROM erp_cand
             QUALIFY row_number() OVER (PARTITION BY product_id, landed_at ORDER BY source_file, source_row) = 1),
periods AS (SELECT product_id, price, landed_at AS valid_from,
                   lead(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at) AS valid_to
            FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY landed_at) AS before FROM landings)
            WHERE before IS DISTINCT FROM price)"""
ERP_PRICE_HISTORY = W.rstrip() + PRICE_PERIODS + "\nSELECT * FROM periods"
PRICE_WHEN_LINKED = W.rstrip() + PRICE_PERIODS + """,
linked AS (SELECT product_id, id_web, min(landed_at) AS linked_at FROM links_cand GROUP BY ALL)
SELECT l.*, a.price AS price_then, b.price AS price_now FROM linked l
LEFT JOIN periods a ON a.product_id = l.product_id AND a.valid_from <= l.linked_at AND (a.valid_to > l.linked_at OR a.valid_to IS NULL)
LEFT JOIN periods b ON b.product_id = l.product_id AND b.valid_to IS NULL"""
PRICE_DRIFT_GATE = W.rstrip() + """,
priced AS (SELECT source_file, price FROM erp_typed WHERE price > 0),
named AS (SELECT source_file, min(landed_at) AS landed_at FROM erp_typed WHERE source_file IN (SELECT source_file FROM priced) GROUP BY ALL),
pairs AS (SELECT a.source_file, b.source_file = a.source_file AS own, p.price
          FROM named a JOIN named b ON (b.landed_at, b.source_file) <= (a.landed_at, a.source_file) JOIN priced p ON p.source_file = b.source_file),
sizes AS (SELECT source_file, count_if(own) AS prices, count_if(NOT own) AS earlier_prices FROM pairs GROUP BY ALL),
steps AS (SELECT source_file, price, sum(count_if(own)) OVER w AS own, sum(count_if(NOT own)) OVER w AS others
          FROM pairs GROUP BY source_file, price WINDOW w AS (PARTITION BY source_file ORDER BY price))
SELECT source_file, landed_at, prices, earlier_prices, drift, coalesce(drift <= 0.1, true) AS passed FROM (
  SELECT source_file, max(abs(own / prices - others / nullif(earlier_prices, 0))) AS drift FROM steps JOIN sizes USING (source_file) GROUP BY ALL)
JOIN sizes USING (source_file) JOIN named USING (source_file)"""

REVENUE_SURVIVOR_RANGE = W.rstrip() + """,
possible AS (SELECT e.product_id, CASE WHEN e.price >= 0 AND w.total_sales >= 0 THEN e.price * w.total_sales ELSE 0 END AS revenue
             FROM erp_cand e JOIN links_cand l USING (product_id) LEFT JOIN web_clean w ON w.sku = l.id_web)
SELECT p.product_id, coalesce(any_value(r.revenue), 0) AS revenue, min(p.revenue) AS lowest_revenue, max(p.revenue) AS highest_revenue
FROM possible p LEFT JOIN revenue r USING (product_id) GROUP BY p.product_id HAVING min(p.revenue) <> max(p.revenue)"""


def _outcomes(source: str, typed: str, required: str, key: str, order: str, product: str = "true") -> str:
    rank = f"row_number() OVER (PARTITION BY {key}, coalesce({product}, false) AND {required} ORDER BY {order})"
    return (f"SELECT '{source}' AS source, source_file, CASE WHEN NOT coalesce({product}, false) THEN 'not_product' "
            f"WHEN NOT ({required}) THEN 'invalid' WHEN {rank} = 1 THEN 'kept' ELSE 'duplicate' END AS outcome FROM {typed}")


ROW_OUTCOME_TOTALS = W.rstrip() + ", outcomes AS (" + " UNION ALL ".join([
    _outcomes("erp", "erp_typed", " AND ".join(f"{c} IS NOT NULL" for c in ERP_BUSINESS), "product_id", "source_file, source_row"),
    _outcomes("shop", "web_typed", "sku IS NOT NULL AND post_title IS NOT NULL AND total_sales IS NOT NULL", "sku",
              "CASE WHEN post_status = 'publish' THEN 0 ELSE 1 END, total_sales DESC, source_file, source_row", "post_type = 'product'"),
    _outcomes("links", "links_typed", "product_id IS NOT NULL AND id_web IS NOT NULL", "product_id", "source_file, source_row")]) + """),
levels AS (SELECT 'file' AS level, source, source_file, outcome FROM outcomes UNION ALL SELECT 'source', source, NULL, outcome FROM outcomes
           UNION ALL SELECT 'run', NULL, NULL, outcome FROM outcomes),
totals AS (SELECT *, count(*) AS rows FROM levels GROUP BY ALL UNION ALL SELECT level, source, source_file, 'all', count(*) FROM levels GROUP BY ALL)
SELECT *, rows / max(rows) OVER (PARTITION BY level, source, source_file) AS share FROM totals"""

LINK_EDIT_EFFECTS = f"""SELECT coalesce(a.product_id, b.product_id) AS product_id, a.sku AS previous_sku, a.revenue AS previous_revenue,
  a.segment AS previous_segment, b.sku, b.revenue, b.segment
FROM ({PRICE_SEGMENTS.replace("FROM product_links", "FROM previous_links")}) a FULL JOIN ({PRICE_SEGMENTS}) b ON a.product_id = b.product_id
WHERE (a.sku, a.revenue, a.segment) IS DISTINCT FROM (b.sku, b.revenue, b.segment)"""
OVERDUE_ORPHAN_LINKS = W.rstrip() + """,
linked AS (SELECT product_id, id_web, min(landed_at) AS linked_at FROM links_cand GROUP BY ALL),
checked AS (SELECT l.*, NOT EXISTS (SELECT 1 FROM erp_cand e WHERE e.product_id = l.product_id AND e.landed_at <= linked_at + INTERVAL 24 HOUR) AS missing_erp,
  NOT EXISTS (SELECT 1 FROM web_cand w WHERE w.sku = l.id_web AND w.landed_at <= linked_at + INTERVAL 24 HOUR) AS missing_web FROM linked l)
SELECT * FROM checked WHERE missing_erp OR missing_web"""
