"""Jobs over users: the user dimension kept from the change feed, the shop
database snapshot, and what joins them to orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import age_years
from shopflow.functions.java import register_aggregate
from shopflow.functions.sql import register_sql_functions
from shopflow.operators.changes import image_columns, is_decimal_text, row_images
from shopflow.operators.relational import exists_in, latest_by_key, with_position
from shopflow.plans.changes import LINE_FIELDS, ORDERS_CTE_SQL, SHOP_DB, USER_FIELDS, order_facts
from shopflow.tables import read_table

# Columns of a user row written as wide-column cells.
PROFILE_COLUMNS = ("login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender")


def user_dimension(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """The current user table: per id, the image of the latest insert or
    update (largest change_seq, then last in its entry), taken whole."""
    images = image_columns(row_images(changes, db, "user_info", ["INSERT", "UPDATE"]), USER_FIELDS,
                           keep=["change_seq", "row_index"])
    return latest_by_key(images, ["id"], ["change_seq", "row_index"]).select(*USER_FIELDS)


def user_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_dimension(read_table(spark, data_dir, "row_changes"))


def _val(name: str) -> str:
    return f"(list_filter(image, lambda e: e.name = '{name}')[-1]).value"


def _latest_images_sql(table: str, types: str, fields) -> str:
    return f"""SELECT change_seq, change_ts, row_index, {", ".join(f"{_val(c)} AS {c}" for c in fields)}
  FROM (SELECT change_seq, change_ts, unnest(rows) AS image, unnest(range(0, len(rows))) AS row_index
        FROM (SELECT DISTINCT ON (change_seq) * FROM row_changes
              WHERE entry_type = 'ROWDATA' AND db_name = 'mall' AND table_name = '{table}'
                AND event_type IN ({types})))
  QUALIFY row_number() OVER (PARTITION BY {_val('id')} ORDER BY change_seq DESC, row_index DESC) = 1"""


USER_DIMENSION_SQL = f"SELECT {', '.join(USER_FIELDS)} FROM ({_latest_images_sql('user_info', "'INSERT','UPDATE'", USER_FIELDS)})"


def prefixed_user_names(users: DataFrame) -> DataFrame:
    """``id`` and ``label = add_name(nick_name)`` through the SQL-registered
    ``add_name`` function."""
    spark = users.sparkSession
    register_sql_functions(spark, ["add_name"])
    return spark.sql("SELECT id, add_name(nick_name) AS label FROM {users}", users=users)


def prefixed_user_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefixed_user_names(read_table(spark, data_dir, "user_accounts"))


PREFIXED_USER_NAMES_SQL = "SELECT id, 'Name:' || coalesce(nick_name, 'null') AS label FROM user_accounts"


def user_profile_to_cells(users: DataFrame) -> DataFrame:
    """Wide user rows as wide-column cells: one ``info`` cell per non-null
    attribute, versioned by the row's last change time in epoch ms."""
    version = F.unix_millis(F.coalesce(F.col("operate_time"), F.col("create_time")))
    wide = users.select(F.col("id").cast("string").alias("row_key"), version.alias("cell_ts"),
                        *[F.col(c).cast("string").alias(c) for c in PROFILE_COLUMNS])
    cells = wide.unpivot(["row_key", "cell_ts"], list(PROFILE_COLUMNS), "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit("info").alias("family"), "qualifier", "value", "cell_ts")


def user_profile_to_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profile_to_cells(read_table(spark, data_dir, "user_accounts"))


USER_PROFILE_TO_CELLS_SQL = """
SELECT row_key, 'info' AS family, qualifier, value, cell_ts FROM (
  UNPIVOT (SELECT CAST(id AS VARCHAR) AS row_key,
                  epoch_us(coalesce(operate_time, create_time)) // 1000 AS cell_ts,
                  login_name, nick_name, name, phone_num, email, user_level,
                  strftime(birthday, '%Y-%m-%d') AS birthday, gender FROM user_accounts)
  ON login_name, nick_name, name, phone_num, email, user_level, birthday, gender
  INTO NAME qualifier VALUE value)
WHERE value IS NOT NULL
"""


# -- orders and their buyers ------------------------------------------------

def integer_text(text) -> F.Column:
    """Text read as a decimal integer (BIGINT), null when it is not one."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def orders_with_known_user(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders whose ``user_id``, read as an integer, is an id of the user
    table; a semi join, so each order appears once."""
    keyed = orders.select(F.col("id").alias("order_id"), "user_id",
                          integer_text(F.col("user_id")).alias("uid"))
    return exists_in(keyed, accounts.select(F.col("id").alias("uid")), ["uid"]).drop("uid")


def orders_with_known_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_known_user(order_facts(read_table(spark, data_dir, "row_changes")),
                                  read_table(spark, data_dir, "user_accounts"))


ORDERS_WITH_KNOWN_USER_SQL = f"""
WITH {ORDERS_CTE_SQL}
SELECT id AS order_id, user_id FROM o
WHERE regexp_full_match(user_id, '[+-]?[0-9]+')
  AND TRY_CAST(user_id AS BIGINT) IN (SELECT id FROM user_accounts)
"""


def lookup_buyers(orders: DataFrame, dimension: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach the buyer record to each order: the dimension row with that id
    (``source = 'primary'``), else the snapshot row whose decimal id equals it
    (``'fallback'``), else none. The chosen record wins whole, so a primary
    record's null attribute stays null.

    Two left joins on the user key; the optimizer broadcasts a user table only
    while its measured size is below the broadcast threshold and otherwise
    shuffles both sides (with adaptive splitting of hot users).
    """
    prim = dimension.select(F.col("id").alias("_pid"), F.col("user_level").alias("_p_level"),
                            F.col("gender").alias("_p_gender"), F.col("birthday").alias("_p_birthday"))
    fall = accounts.select(F.col("id").cast("string").alias("_fid"), F.col("user_level").alias("_f_level"),
                           F.col("gender").alias("_f_gender"),
                           F.date_format("birthday", "yyyy-MM-dd").alias("_f_birthday"))
    # Orders without a user id cannot match; they skip both joins (a shuffle
    # would otherwise send all of them to one task).
    keyed = orders.where(F.col("user_id").isNotNull())
    joined = (keyed.join(prim, keyed["user_id"] == prim["_pid"], "left")
              .join(fall, keyed["user_id"] == fall["_fid"], "left"))
    unkeyed = orders.where(F.col("user_id").isNull()).select(
        *orders.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in prim.schema.fields + fall.schema.fields])
    joined = joined.unionByName(unkeyed)
    source = (F.when(F.col("_pid").isNotNull(), F.lit("primary"))
              .when(F.col("_fid").isNotNull(), F.lit("fallback")))

    def pick(primary: str, fallback: str) -> F.Column:
        return F.when(F.col("_pid").isNotNull(), F.col(primary)).otherwise(F.col(fallback))

    return joined.select(*orders.columns, source.alias("source"),
                         pick("_p_level", "_f_level").alias("user_level"),
                         pick("_p_gender", "_f_gender").alias("gender"),
                         pick("_p_birthday", "_f_birthday").alias("birthday"))


def user_lookup_with_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "row_changes")
    orders = order_facts(changes).select(F.col("id").alias("order_id"), "user_id")
    return lookup_buyers(orders, user_dimension(changes), read_table(spark, data_dir, "user_accounts"))


USER_LOOKUP_WITH_FALLBACK_SQL = f"""
WITH {ORDERS_CTE_SQL},
d AS ({USER_DIMENSION_SQL})
SELECT o.id AS order_id, o.user_id,
  CASE WHEN d.id IS NOT NULL THEN 'primary' WHEN a.id IS NOT NULL THEN 'fallback' END AS source,
  CASE WHEN d.id IS NOT NULL THEN d.user_level ELSE a.user_level END AS user_level,
  CASE WHEN d.id IS NOT NULL THEN d.gender ELSE a.gender END AS gender,
  CASE WHEN d.id IS NOT NULL THEN d.birthday ELSE strftime(a.birthday, '%Y-%m-%d') END AS birthday
FROM o LEFT JOIN d ON o.user_id = d.id LEFT JOIN user_accounts a ON o.user_id = CAST(a.id AS VARCHAR)
"""


def mean_order_amount(orders: DataFrame) -> DataFrame:
    """Orders and mean order amount per province, through the aggregate that is
    registered as ``mean_amount``."""
    spark = orders.sparkSession
    register_aggregate(spark, "mean_amount")
    return spark.sql("SELECT province_id, count(*) AS orders, mean_amount(total_amount) AS avg_amount FROM {orders} GROUP BY province_id", orders=orders)


def mean_order_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_order_amount(order_facts(read_table(spark, data_dir, "row_changes")))


MEAN_ORDER_AMOUNT_SQL = f"""
WITH {ORDERS_CTE_SQL}
SELECT province_id, count(*) AS orders, avg(total_amount) AS avg_amount FROM o GROUP BY province_id
"""


def sorted_orders(facts: DataFrame) -> DataFrame:
    """Orders by ascending amount (nulls last), equal amounts in change
    order; ``position`` numbers them 1..n without a single-task sort."""
    order = [F.col("total_amount").asc_nulls_last(), F.col("change_seq"), F.col("row_index"), F.col("order_id")]
    ranked = with_position(facts.select(F.col("id").alias("order_id"), "total_amount", "change_seq", "row_index"),
                           order)
    return ranked.select(F.col("position").cast("int"), "order_id", "total_amount").orderBy("position")


def sorted_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_orders(order_facts(read_table(spark, data_dir, "row_changes"), with_timing=True))


SORTED_ORDERS_SQL = f"""
WITH {ORDERS_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_amount ASC NULLS LAST, change_seq, row_index, id) AS INTEGER) AS position,
       id AS order_id, total_amount FROM o
"""


# -- order lines -------------------------------------------------------------

def order_lines(changes: DataFrame, db: str = SHOP_DB) -> DataFrame:
    """Order-line inserts, one per line id (largest change_seq, then last in
    its entry), with ``line_ts`` = the entry's commit time."""
    images = image_columns(row_images(changes, db, "order_detail", ["INSERT"]), LINE_FIELDS,
                           keep=["change_seq", "change_ts", "row_index"])
    return latest_by_key(images, ["id"], ["change_seq", "row_index"]).withColumnRenamed("change_ts", "line_ts")


LINES_SQL = f"SELECT *, change_ts AS line_ts FROM ({_latest_images_sql('order_detail', "'INSERT'", LINE_FIELDS)})"


def full_outer_match(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (order, line) pair on ``order.id = line.order_id``, plus orders
    without lines and lines without orders.

    Rows with a null key can never match, and a shuffle would send all of
    them to one task, so they bypass the join and are added back as
    unmatched rows.
    """
    o = orders.select(F.col("id").alias("_oid"), "create_time")
    li = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_loid"), "sku_id")
    joined = o.where(F.col("_oid").isNotNull()).join(
        li.where(F.col("_loid").isNotNull()), F.col("_oid") == F.col("_loid"), "full_outer")
    out = ["order_id", "order_detail_id", "create_time", "sku_id"]
    matched = joined.select(F.coalesce("_oid", "_loid").alias("order_id"), "order_detail_id", "create_time", "sku_id")
    lone_orders = o.where(F.col("_oid").isNull()).select(
        F.col("_oid").alias("order_id"), F.lit(None).cast("string").alias("order_detail_id"), "create_time",
        F.lit(None).cast("string").alias("sku_id"))
    lone_lines = li.where(F.col("_loid").isNull()).select(
        F.col("_loid").alias("order_id"), "order_detail_id", F.lit(None).cast("string").alias("create_time"), "sku_id")
    return matched.unionByName(lone_orders).unionByName(lone_lines).select(*out)


def order_line_outer_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "row_changes")
    return full_outer_match(order_facts(changes), order_lines(changes))


ORDER_LINE_OUTER_MATCH_SQL = f"""
WITH {ORDERS_CTE_SQL}, l AS ({LINES_SQL})
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id, o.create_time, l.sku_id
FROM o FULL OUTER JOIN l ON o.id = l.order_id
"""


def interval_join(orders: DataFrame, lines: DataFrame, within_seconds: int = 100) -> DataFrame:
    """Lines paired with their order when the two commit times differ by at
    most ``within_seconds`` (both ends included), in either order.

    Equality on the order id plus a range condition on time: Spark plans an
    equi-join with a post-filter, and the same condition bounds the join
    state when both sides are streams with watermarks.
    """
    o = orders.withColumnRenamed("change_ts", "order_ts")
    li = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_line_order"),
                      *[F.col(c).alias(f"line_{c}") for c in ("sku_id", "sku_name", "order_price")], "line_ts",
                      *[c for c in ("line_seq", "line_index", "line_batch") if c in lines.columns])
    cond = ((o["id"] == li["_line_order"])
            & (li["line_ts"] >= o["order_ts"] - F.expr(f"INTERVAL {within_seconds} SECONDS"))
            & (li["line_ts"] <= o["order_ts"] + F.expr(f"INTERVAL {within_seconds} SECONDS")))
    return o.join(li, cond, "inner").drop("_line_order")


def order_line_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "row_changes")
    pairs = interval_join(order_facts(changes, with_timing=True), order_lines(changes))
    return pairs.select("order_detail_id", F.col("id").alias("order_id"), "order_ts", "line_ts")


ORDER_LINE_INTERVAL_JOIN_SQL = f"""
WITH {ORDERS_CTE_SQL}, l AS ({LINES_SQL})
SELECT l.id AS order_detail_id, o.id AS order_id, o.change_ts AS order_ts, l.line_ts
FROM o JOIN l ON o.id = l.order_id
 AND l.line_ts BETWEEN o.change_ts - INTERVAL 100 SECOND AND o.change_ts + INTERVAL 100 SECOND
"""


def valid_date(text) -> F.Column:
    """``yyyy-MM-dd`` text as a DATE; null when it is not a valid date."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))


def sale_details(pairs: DataFrame, dimension: DataFrame, accounts: DataFrame, as_of: str,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The sale-detail wide row of each paired order line, with the buyer's
    gender, level and age (365-day years to ``as_of``, floored). Columns
    named in ``keep`` are carried through unchanged."""
    base = pairs.select(*keep,
        "order_detail_id", F.col("id").alias("order_id"), "order_status", "create_time", "user_id",
        F.col("line_sku_id").alias("sku_id"), F.col("line_sku_name").alias("sku_name"),
        F.when(is_decimal_text(F.col("line_order_price")), F.col("line_order_price").cast("double")).alias("sku_price"),
        F.col("create_date").alias("dt"))
    buyers = lookup_buyers(base, dimension, accounts)
    return buyers.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        F.col("gender").alias("user_gender"),
        age_years(valid_date(F.col("birthday")), F.lit(as_of).cast("date")).alias("user_age"),
        "user_level", "sku_price", "sku_name", "dt", *keep)


SALE_AS_OF = "2026-03-09"


def sale_details_job(spark: SparkSession, data_dir: str, as_of: str = SALE_AS_OF) -> DataFrame:
    changes = read_table(spark, data_dir, "row_changes")
    pairs = interval_join(order_facts(changes, with_timing=True), order_lines(changes))
    return sale_details(pairs, user_dimension(changes), read_table(spark, data_dir, "user_accounts"), as_of)


SALE_DETAILS_SQL = f"""
WITH {ORDERS_CTE_SQL}, l AS ({LINES_SQL}), d AS ({USER_DIMENSION_SQL}),
p AS (SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
             l.sku_id, l.sku_name, l.order_price, o.create_date AS dt
      FROM o JOIN l ON o.id = l.order_id
       AND l.line_ts BETWEEN o.change_ts - INTERVAL 100 SECOND AND o.change_ts + INTERVAL 100 SECOND),
b AS (SELECT p.*, d.id AS pid,
        CASE WHEN d.id IS NOT NULL THEN d.gender ELSE a.gender END AS user_gender,
        CASE WHEN d.id IS NOT NULL THEN d.user_level ELSE a.user_level END AS user_level,
        CASE WHEN d.id IS NOT NULL THEN
               CASE WHEN regexp_full_match(d.birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN TRY_CAST(try_strptime(d.birthday, '%Y-%m-%d') AS DATE) END
             ELSE a.birthday END AS bday
      FROM p LEFT JOIN d ON p.user_id = d.id LEFT JOIN user_accounts a ON p.user_id = CAST(a.id AS VARCHAR))
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, user_gender,
       CAST(floor(date_diff('day', bday, DATE '{SALE_AS_OF}') / 365) AS INTEGER) AS user_age,
       user_level,
       CASE WHEN regexp_full_match(order_price, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(order_price AS DOUBLE) END AS sku_price,
       sku_name, dt
FROM b
"""


# -- the shop database's user table ---------------------------------------------

PARTITIONS = 4
# Column types of the shop database's user table.
USER_TABLE_TYPES = {
    "id": "BIGINT", "login_name": "CLOB", "nick_name": "CLOB", "name": "CLOB",
    "phone_num": "CLOB", "email": "CLOB", "user_level": "CLOB",
    "birthday": "DATE", "gender": "CLOB",
}


def dimension_for_database(dimension: DataFrame) -> DataFrame:
    """User dimension rows shaped for the database table: id as BIGINT,
    birthday as DATE (null unless a valid yyyy-MM-dd date)."""
    return dimension.select(integer_text(F.col("id")).alias("id"),
                            *[F.col(c) for c in USER_TABLE_TYPES if c not in ("id", "birthday")],
                            valid_date(F.col("birthday")).alias("birthday")).where(F.col("id").isNotNull()) \
        .select(*USER_TABLE_TYPES)


def sync_users_to_database(spark: SparkSession, data_dir: str, url: str, table: str) -> DataFrame:
    """Upsert the current user dimension into the database user table with
    one staged, set-based, committed merge; return the table afterwards.
    Rerunning with the same feed leaves the same table."""
    from shopflow.sinks.jdbc import merge_rows
    from shopflow.sources.jdbc import read_table_parallel
    source = dimension_for_database(user_dimension(read_table(spark, data_dir, "row_changes")))
    merge_rows(source, url, table, ["id"], USER_TABLE_TYPES)
    return read_table_parallel(spark, url, table, "id", PARTITIONS).select(*USER_TABLE_TYPES)

