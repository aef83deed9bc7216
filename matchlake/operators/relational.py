"""Relational reports and table maintenance over generic entity frames.

Publishing: ``titles(title_id, title, type, pub_id, price)``, ``authors(au_id, au_name, city)``,
``publishers(pub_id, pub_name, city, region_id)``, ``employees(emp_id, emp_name, salary, level,
pub_id)``, ``links(au_id, title_id)`` and ``sales(store_id, title_id, qty)``.
Retail: ``users(user_id, name, role, gender)``, ``sessions(user_id, login, logout)``,
``orders(order_id, user_id)``, ``lines(order_id, product_id, supplier_id, quantity, amount,
extendedprice, discount)``, ``products(product_id, product_name)``, ``suppliers(supplier_id,
supplier_name, warehouse_id)``, ``warehouses(warehouse_id, warehouse_name)``.

Each function names the columns it needs; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _like_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


# ----------------------------------------------------------------------------- title filters

def titles_containing(titles: DataFrame, text: str) -> DataFrame:
    """Titles containing ``text``, ignoring case (accents are not folded)."""
    return titles.where(F.col("title").ilike(f"%{_like_escape(text)}%")).select("title_id", "title")


def titles_without_prefix(titles: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Titles starting with none of ``prefixes``, ignoring case; null titles are left out."""
    cond = F.col("title").isNotNull()
    for p in prefixes:
        cond = cond & ~F.col("title").ilike(f"{_like_escape(p)}%")
    return titles.where(cond).select("title_id", "title")


def titles_with_char_at(titles: DataFrame, pos: int, char: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Titles whose character at 1-based ``pos`` is ``char`` and whose first character is none of
    ``exclude``, ignoring case."""
    t = F.lower(F.col("title"))
    cond = (F.length("title") >= pos) & (F.substring(t, pos, 1) == char.lower())
    for x in exclude:
        cond = cond & (F.substring(t, 1, 1) != x.lower())
    return titles.where(F.coalesce(cond, F.lit(False))).select("title_id", "title")


def titles_in_initial_range(titles: DataFrame, lo: str, hi: str) -> DataFrame:
    """Titles whose first character, upper-cased, is a basic Latin letter between ``lo`` and ``hi``."""
    first = F.upper(F.substring("title", 1, 1))
    cond = first.rlike("^[A-Z]$") & (first >= lo.upper()) & (first <= hi.upper())
    return titles.where(F.coalesce(cond, F.lit(False))).select("title_id", "title")


# ----------------------------------------------------------------------------- same-city joins

def same_city(authors: DataFrame, publishers: DataFrame, how: str = "inner") -> DataFrame:
    """Author and publisher pairs sharing a city: inner, left (keep authors), right (keep
    publishers) or full. ``city`` is whichever side is present."""
    a, p = authors.select("au_id", "city"), publishers.select("pub_id", "city")
    out = _city_pairs(a, p)
    if how in ("left", "full"):
        out = out.unionByName(_alone(a, p))
    if how in ("right", "full"):
        out = out.unionByName(_alone(p, a))
    return out


def _alone(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows without a partner in their city, as pairs with a null id on the other side."""
    kept = rows.join(others.select("city").distinct(), "city", "left_anti")
    ids = [F.col(c) if c in rows.columns else F.lit(None).cast(others.schema[c].dataType).alias(c) for c in ("au_id", "pub_id")]
    return kept.select(*ids, F.col("city").cast("int").alias("city"))


def _city_pairs(a: DataFrame, p: DataFrame, pairs_per_task: int = 4_000_000) -> DataFrame:
    """All pairs of a city, its authors dealt out to as many blocks as its pairs need.

    Few rows make very many pairs, so the number of pairs and not that of rows decides how many tasks share them.
    """
    pairs = a.groupBy("city").agg(F.count(F.lit(1)).alias("n")).join(p.groupBy("city").agg(F.count(F.lit(1)).alias("m")), "city").select(
        "city", (F.col("n") * F.col("m")).alias("pairs"))
    tasks = int(pairs.agg(F.sum("pairs")).first()[0] or 0) // pairs_per_task + 1
    blocks = pairs.select("city", F.ceil(F.col("pairs") * 4 / pairs_per_task).alias("blocks"))
    one = a.join(blocks, "city").withColumn("block", F.pmod(F.xxhash64("au_id"), "blocks")).drop("blocks")
    all_blocks = p.join(blocks, "city").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    return one.repartition(tasks, "city", "block").join(all_blocks.repartition(tasks, "city", "block"), ["city", "block"]).select(
        "au_id", "pub_id", F.col("city").cast("int").alias("city"))


def same_city_union(authors: DataFrame, publishers: DataFrame) -> DataFrame:
    """Distinct union of the left and right same-city joins."""
    # Distinct authors and publishers make distinct pairs; only those left alone can still be equal, without ids and city.
    a, p = authors.select("au_id", "city").distinct(), publishers.select("pub_id", "city").distinct()
    return _city_pairs(a, p).unionByName(_alone(a, p).unionByName(_alone(p, a)).distinct())


# ----------------------------------------------------------------------------- employees

def label_by_parent(employees: DataFrame, publishers: DataFrame) -> DataFrame:
    """Employees with their publisher's name; employees without a publisher are left out."""
    return employees.join(publishers, "pub_id").select("emp_id", "emp_name", "pub_name")


def employees_at_level(employees: DataFrame, publishers: DataFrame, regions: DataFrame, level: str) -> DataFrame:
    """Employees of a level with their publisher and its region (a three-table star join)."""
    e = employees.where(F.col("level") == level)
    return e.join(publishers, "pub_id").join(regions, "region_id").select("emp_id", "emp_name", "pub_name", "region_name")


def filter_by_parent(child: DataFrame, parent: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Child rows with at least one parent row (on ``key``) satisfying ``predicate``; each child once."""
    return child.join(parent.where(predicate).select(key), key, "left_semi")


def earning_more_than(employees: DataFrame, person: str) -> DataFrame:
    """Employees paid strictly more than ``person``.

    The named salary is a scalar subquery: it fails the job when several employees carry the
    name, and yields no rows when none does or the salary is null.
    """
    threshold = employees.where(F.col("emp_name") == person).select("salary").scalar()
    return employees.where(F.col("salary") > threshold)


def earning_above_average(employees: DataFrame) -> DataFrame:
    """Employees whose salary is at least the mean salary rounded half away from zero."""
    threshold = employees.select(F.round(F.avg("salary"), 0)).scalar()
    return employees.where(F.col("salary") >= threshold)


def lowest_paid_in_grade(employees: DataFrame) -> DataFrame:
    """Employees at their grade's minimum salary (ties kept; null grades and salaries dropped)."""
    e = employees.where(F.col("level").isNotNull() & F.col("salary").isNotNull())
    lows = e.groupBy("level").agg(F.min("salary").alias("salary"))
    return e.join(lows, ["level", "salary"], "left_semi").distinct()


def employees_with_manager(employees: DataFrame, manager_col: str) -> DataFrame:
    """Employees whose ``manager_col`` names another existing employee."""
    ids = employees.select(F.col("emp_id").alias(manager_col))
    e = employees.where(F.col(manager_col).isNotNull() & (F.col(manager_col) != F.col("emp_id")))
    return e.join(ids, manager_col, "left_semi")


def headcount_by_level(employees: DataFrame) -> DataFrame:
    return employees.groupBy("level").agg(F.count(F.lit(1)).alias("headcount"))


def avg_salary_by_publisher(employees: DataFrame, publishers: DataFrame) -> DataFrame:
    """Mean salary per publisher with at least one employee, labelled by its name."""
    per = employees.groupBy("pub_id").agg(F.avg("salary").alias("avg_salary"))
    return per.join(publishers, "pub_id").select("pub_id", "pub_name", "avg_salary")


def seniors_by_publisher(employees: DataFrame, publishers: DataFrame, level: str) -> DataFrame:
    """Employees at ``level`` per publisher that has any employee (0 when none at that level)."""
    per = employees.groupBy("pub_id").agg(F.count_if(F.col("level") == level).alias("seniors"))
    return per.join(publishers, "pub_id").select("pub_id", "pub_name", "seniors")


def avg_price_by_publisher(titles: DataFrame) -> DataFrame:
    return titles.groupBy("pub_id").agg(F.avg("price").alias("avg_price"))


# ----------------------------------------------------------------------------- authorship

def authors_never_published_by(authors: DataFrame, links: DataFrame, publisher) -> DataFrame:
    """Authors with no title at ``publisher`` (``links`` has au_id and pub_id), including authors with no titles."""
    at = links.where(F.col("pub_id") == publisher).select("au_id")
    return authors.join(at, "au_id", "left_anti").select("au_id", "au_name")


def authors_only_published_by(authors: DataFrame, links: DataFrame, publisher) -> DataFrame:
    """Authors with at least one title, every one of them at ``publisher``; a null publisher is not it."""
    only = links.groupBy("au_id").agg(
        F.bool_and(F.coalesce(F.col("pub_id") == publisher, F.lit(False))).alias("__all")
    ).where("__all").select("au_id")
    return authors.join(only, "au_id", "left_semi").select("au_id", "au_name")


def title_sales(titles: DataFrame, sales: DataFrame) -> DataFrame:
    """Summed quantity per title; titles without sales count 0."""
    per = sales.groupBy("title_id").agg(F.sum("qty").alias("sales"))
    return titles.select("title_id").join(per, "title_id", "left").select("title_id", F.coalesce("sales", F.lit(0.0)).alias("sales"))


def _top(df: DataFrame, order: list, k: int, rank_name: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_authors_by_sales(authors: DataFrame, links: DataFrame, sales: DataFrame, k: int = 5) -> DataFrame:
    """Authors by the total quantity sold of their titles (each co-author gets full credit)."""
    per_title = sales.groupBy("title_id").agg(F.sum("qty").alias("sales"))
    totals = links.join(per_title, "title_id", "left").groupBy("au_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_qty"))
    named = totals.join(authors.select("au_id", "au_name"), "au_id")
    return _top(named, [F.desc("total_qty"), F.asc("au_id")], k, "rank").select("rank", "au_id", "au_name", "total_qty")


def authors_of_top_titles(authors: DataFrame, links: DataFrame, titles: DataFrame, sales: DataFrame, k: int = 5) -> DataFrame:
    """Authors of the ``k`` best-selling titles (ties by title id)."""
    top = _top(title_sales(titles, sales), [F.desc("sales"), F.asc("title_id")], k, "title_rank")
    return top.join(links, "title_id").join(authors.select("au_id", "au_name"), "au_id").select(
        "title_rank", "title_id", "au_id", "au_name")


def most_prolific_authors(links: DataFrame, k: int = 3) -> DataFrame:
    """Authors with the most titles (ties by author id)."""
    counts = links.groupBy("au_id").agg(F.count_distinct("title_id").alias("titles"))
    return _top(counts, [F.desc("titles"), F.asc("au_id")], k, "rank").select("rank", "au_id", "titles")


def best_selling_type(sales: DataFrame, titles: DataFrame, k: int = 1) -> DataFrame:
    """Title types by summed quantity sold; lines without a title are left out."""
    per = sales.join(titles.select("title_id", "type"), "title_id").groupBy("type").agg(F.sum("qty").alias("quantity"))
    return _top(per, [F.desc("quantity"), F.asc("type")], k, "rank").select("rank", "type", "quantity")


def top_titles_per_store(sales: DataFrame, titles: DataFrame, k: int = 2) -> DataFrame:
    """Each store's ``k`` best-selling titles with name and price (ties by title id).

    Quantities are summed first, so the per-store ranking window only sees one row per
    (store, title); Spark also applies the ``rank <= k`` limit inside each window group.
    """
    per = sales.groupBy("store_id", "title_id").agg(F.sum("qty").alias("qty"))
    w = Window.partitionBy("store_id").orderBy(F.desc("qty"), F.asc("title_id"))
    top = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(titles.select("title_id", "title", "price"), "title_id", "left").select(
        "store_id", "rank", "title_id", "title", "price", "qty")


# ----------------------------------------------------------------------------- retail

def session_seconds(sessions: DataFrame) -> DataFrame:
    """Closed sessions with their length in whole seconds (fractions dropped)."""
    closed = sessions.where(F.col("login").isNotNull() & F.col("logout").isNotNull())
    micros = F.unix_micros(F.col("logout").cast("timestamp")) - F.unix_micros(F.col("login").cast("timestamp"))
    whole = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000))
    return closed.withColumn("seconds", whole.cast("bigint"))


def avg_session_seconds(sessions: DataFrame) -> DataFrame:
    """Mean closed-session length per user; open sessions are ignored."""
    return session_seconds(sessions).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("seconds").alias("avg_seconds"))


def top_role_by_session(sessions: DataFrame, users: DataFrame, agg: str = "avg") -> DataFrame:
    """The role with the longest mean session (``agg='sum'``: the most total time); ties by role."""
    fn = {"avg": F.avg, "sum": F.sum}[agg]
    per = session_seconds(sessions).join(users.select("user_id", "role"), "user_id").where(F.col("role").isNotNull())
    per = per.groupBy("role").agg(fn("seconds").cast("double").alias("value"))
    return per.orderBy(F.desc("value"), F.asc("role")).limit(1)


def purchases_of_user(users: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, name: str) -> DataFrame:
    """Products one user (found by name, ignoring case) bought, with summed quantities."""
    u = users.where(F.lower("name") == name.lower()).select("user_id")
    o = orders.join(u, "user_id", "left_semi").select("order_id")
    bought = lines.join(o, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    return bought.join(products.select("product_id", "product_name"), "product_id").select("product_id", "product_name", "quantity")


def revenue_by_warehouse(lines: DataFrame, suppliers: DataFrame, warehouses: DataFrame, measure: str = "line") -> DataFrame:
    """Revenue per warehouse (largest first, ties by id).

    ``line`` sums each line's extended price net of discount once per line; ``order`` sums the
    stored ``amount`` of each line as given.
    """
    value = F.col("extendedprice") * (1 - F.col("discount")) if measure == "line" else F.col("amount")
    per = lines.join(suppliers.select("supplier_id", "warehouse_id"), "supplier_id").groupBy("warehouse_id").agg(
        F.sum(value).alias("revenue"))
    named = per.join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    w = Window.orderBy(F.desc("revenue"), F.asc("warehouse_id"))
    return named.select("warehouse_id", "warehouse_name", "revenue", F.row_number().over(w).cast("int").alias("rank"))


def suppliers_of_top_products(lines: DataFrame, products: DataFrame, suppliers: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` products by summed quantity and every existing supplier on their lines."""
    lines = lines.where(F.col("product_id").isNotNull())
    per = lines.groupBy("product_id").agg(F.sum("quantity").alias("__q"))
    top = _top(per, [F.desc("__q"), F.asc("product_id")], k, "product_rank")
    pairs = lines.select("product_id", "supplier_id").distinct().join(top.select("product_id", "product_rank"), "product_id")
    return pairs.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id").join(
        products.select("product_id", "product_name"), "product_id", "left").select(
        "product_rank", "product_id", "product_name", "supplier_id", "supplier_name")


def assign_profile_image(users: DataFrame) -> DataFrame:
    """Profile image from gender: male.jpg, female.jpg (any case), other.jpg otherwise."""
    g = F.upper("gender")
    image = F.when(g == "MALE", "male.jpg").when(g == "FEMALE", "female.jpg").otherwise("other.jpg")
    return users.withColumn("image", image)


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total as the sum of quantity x amount over its lines; null without lines."""
    per = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("amount")).alias("total"))
    return orders.select("order_id").join(per, "order_id", "left")


def apply_invoice_tax(invoices: DataFrame, rate: float = 0.10) -> DataFrame:
    """``tax = amount * rate`` on every invoice."""
    return invoices.withColumn("tax", F.col("amount") * F.lit(rate))


def apply_corrections(table: DataFrame, patches: DataFrame, match_col: str, fold_case: bool = True) -> DataFrame:
    """Overwrite the patched columns of every row whose ``match_col`` equals a patch's value.

    ``patches`` holds ``match_col`` and the columns to set; rows without a patch keep theirs.
    """
    set_cols = [c for c in patches.columns if c != match_col]
    key = (lambda c: F.lower(c)) if fold_case else (lambda c: c)
    p = patches.select(key(F.col(match_col)).alias("__k"), *[F.col(c).alias(f"__p_{c}") for c in set_cols]).dropDuplicates(["__k"])
    j = table.join(p, key(F.col(match_col)) == F.col("__k"), "left")
    out = [F.when(F.col("__k").isNotNull(), F.col(f"__p_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
           for c in table.columns]
    return j.select(*out)


def classify_contacts(contacts: DataFrame, column: str = "contact") -> DataFrame:
    """Each non-blank contact with its kind (email, whatsapp or url)."""
    from matchlake.functions.contacts import contact_kind, is_blank

    return contacts.where(~is_blank(column)).withColumn("kind", contact_kind(column))
