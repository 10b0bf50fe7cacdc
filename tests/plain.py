"""Naive reference implementations of the library's rules, and helpers for comparing results."""

import math
import re
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.sources.schemas import TABLES


def words(text):
    return set(
        re.findall(
            "[a-z0-9_]+", (text or "").encode("ascii", "ignore").decode().lower()
        )
    )


def common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


def score(left, right):
    a, b = words(left), words(right)
    if not a or not b:
        return 0
    shared = " ".join(sorted(a & b))
    x, y = (f"{shared} {' '.join(sorted(diff))}".strip() for diff in (a - b, b - a))
    pairs = ((shared, x), (shared, y), (x, y))
    return round(
        max(200 * common_subsequence(p, q) / (len(p) + len(q)) for p, q in pairs)
    )


def addresses_match(left, right, threshold=75):
    return left.split()[0] == right.split()[0] and score(left, right) >= threshold


def miles(a, b):
    """Return the great-circle distance in miles, computed from the chord length."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 3958.8
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def components(nodes, edges):
    """Return the connected components as a set of frozensets."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in component_by_node.values()}


def group_by_label(pairs):
    """Group ``(member, label)`` pairs by label and return the groups as a set of frozensets."""
    members_by_label = {}
    for member, label in pairs:
        members_by_label.setdefault(label, set()).add(member)
    return {frozenset(group) for group in members_by_label.values()}


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def bag(table):
    """Return an Arrow table's rows as a multiset, ignoring row order and floating-point noise."""

    def normalize(value):
        if isinstance(value, float):
            return f"{value:.6f}"
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, dict):
            return normalize(list(value.values()))
        return tuple(map(normalize, value)) if isinstance(value, list) else value

    return Counter(map(normalize, table.to_pylist()))


def create_df(spark, data, schema):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def column(df, name):
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in rows(df, name)]


def collect_plan_metrics(df):
    """Execute a DataFrame and return the name and metrics of each node in its final plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    node_metrics = []
    while stack:
        node = stack.pop()
        name, metrics, children = node.nodeName(), node.metrics(), node.children()
        keys = filter(
            metrics.contains, ("numOutputRows", "numFiles", "shuffleRecordsWritten")
        )
        node_metrics.append((name, {key: metrics.apply(key).value() for key in keys}))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(children.apply(i) for i in range(children.size()))
    return node_metrics


def get_max_plan_rows(df):
    """Return the largest output row count of any node in a DataFrame's executed plan."""
    return max(
        metrics.get("numOutputRows", 0) for _, metrics in collect_plan_metrics(df)
    )


def write_table(df, path):
    """Write a DataFrame to a single Parquet file."""
    pq.write_table(df.toArrow(), path)
