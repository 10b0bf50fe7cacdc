"""Minimum-cost repair of the role order in conversations, with an audit trail.

Spark classifies each row's fault and encodes a conversation as its *shape*, one symbol per row.
Only shapes are passed to the solver in :mod:`leadloom.llm.derivation`; Spark then applies the
resulting edits to the texts.

A task holds at most one *chunk* of a conversation's rows, identified by the ``piece`` column. A
typical conversation is a single chunk. For a longer one, each chunk produces its minimum-cost
candidate repair between each pair of states (the ``offers`` column), and the same solver selects
among the candidates. This is equivalent to repairing the whole conversation at once. If there are
too many chunks for one solver call, *runs* of consecutive chunks are combined by tree reduction.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter
from string import ascii_lowercase, whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from leadloom.errors import InputError
from leadloom.llm.derivation import (
    CLOSED,
    END,
    MUST_GO,
    OPENING,
    OTHER_ROLE,
    EditCosts,
    Repair,
    find_min_cost_repairs,
    iter_repaired_turns,
    find_shape_repairs,
)
from leadloom.sources.scratch import materialize

ROWS_PER_CHUNK = 1024
RUN_PIECES = 1024

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_CHUNK_KEYS = ["conversation", "piece"]
_CANDIDATES_SCHEMA = "array<struct<cost: bigint, audit: string, entry: int, exit: int>>"
_STATES_SCHEMA = "array<struct<piece: bigint, entry: int, exit: int>>"
_ILLEGAL_TRANSITION_PATTERN = "(?!su|ua|au).(?=.)"
_REPORTS_PER_BATCH = 4096

# Most conversations share a few shapes, so each task caches their solutions.
_SHAPE_CACHE_SIZE = 2048


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_rows: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repair ``turns (conv_id, turn, role, text)``, returning a row per ``conv_id`` and ``piece``.

    A row's fault is the first that applies: ``blank`` if it contains only whitespace, ``duplicate``
    if an earlier row has the same role and text, and ``truncated`` unless it ends in ``.``, ``!``
    or ``?``. Blank and duplicate rows are deleted. Other rows may be kept, deleted or reassigned to
    the expected role, and empty turns may be inserted, so that the role initials match
    ``(s?(ua)+)?``. Cost ties are broken by the lexicographically smallest ``audit``.

    Each chunk has its repaired ``turns``, each with ``role``, ``text`` and its original ``turn``,
    and its contribution to ``COUNT_COLUMNS``: the missing turn numbers, the faults, the ``illegal``
    role transitions, and the ``cost``. ``whole`` is true if the conversation has at most
    ``piece_rows`` rows.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    a single space, and rows with a null id form one conversation. Texts are compared in full,
    regardless of length. Repeated rows count as duplicates, other columns are ignored, and empty
    input produces empty output.
    """
    if piece_rows < 1:
        raise InputError("piece_rows must be at least 1")
    # Wrap the id in a struct to get a null-safe join key.
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        *(coalesce(col(name).cast("string"), lit(" ")) for name in ("role", "text")),
    ).toDF("conversation", "turn", "role", "text")
    row_counts = rows.groupBy("conversation").count()
    oversized_ids = materialize(
        row_counts.where(col("count") > piece_rows).select("conversation")
    )
    if oversized_ids.isEmpty():
        return _apply_repairs(_build_single_chunks(rows), costs)
    single_chunks = _build_single_chunks(
        rows.join(oversized_ids, "conversation", "left_anti")
    )
    split_chunks = _split_into_chunks(
        rows.join(oversized_ids, "conversation", "left_semi"), costs, piece_rows
    )
    return _apply_repairs(single_chunks, costs).union(
        _apply_repairs(split_chunks, costs)
    )


def summarize_repairs(
    chunks: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired ``role:text`` lines, joined by line feeds, and is computed
    incrementally, one chunk at a time. A ``conv_id`` in ``expected`` that has no rows gets zero
    counts, an empty audit and the digest of the empty string.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    joined_lines = array_join(lines, "\n").cast("binary").alias("lines")
    partials = chunks.select(
        "conv_id", "piece", "whole", *COUNT_COLUMNS, "audit", joined_lines
    )
    schema = chunks.select("conv_id", *COUNT_COLUMNS, "audit").schema.add(
        "repaired_sha256", "string"
    )
    schema = schema.toNullable()
    reducer = partial(_reduce_chunks, to_arrow_schema(schema))
    split_chunks = partials.where("NOT whole").repartition("conv_id")
    split_chunks = split_chunks.sortWithinPartitions("conv_id", "piece")
    report = (
        partials.where("whole")
        .mapInArrow(reducer, schema)
        .union(split_chunks.mapInArrow(reducer, schema))
    )
    if expected is None:
        return report
    expected_ids = expected.select(struct("conv_id").alias("conversation")).distinct()
    return (
        report.withColumn("conversation", struct("conv_id"))
        .join(expected_ids, "conversation", "full")
        .select("conversation.conv_id", *report.columns[1:])
        .fillna(_build_report([]))
    )


def _build_single_chunks(rows: DataFrame) -> DataFrame:
    """Build one chunk per conversation, shuffling the texts only once."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    flagged_df = rows.repartition("conversation").withColumns(
        {"piece": lit(0).cast("bigint"), "seen": row_number().over(dedup_window) > 1}
    )
    return _aggregate_chunk_rows(flagged_df).selectExpr(
        *_CHUNK_KEYS,
        "rows",
        "initials",
        f"shape || '{END}' AS shape",
        f"{OPENING} AS entry",
        f"{CLOSED} AS exit",
        "bigint(NULL) AS turn_before",
        "true AS whole",
    )


def _split_into_chunks(rows: DataFrame, costs: EditCosts, piece_rows: int) -> DataFrame:
    """Range-sort long conversations into chunks, each with its entry and exit states."""
    sort_keys = ("conversation", "turn", "role")
    # A text prefix is enough to sample the range bounds. Each partition then sorts on full texts.
    partitioned_df = rows.repartitionByRange(*sort_keys, substring("text", 1, 32))
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys, "text")
    sorted_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id())
    )
    first_occurrences = sorted_df.groupBy(
        "conversation", "role", sha2("text", 256)
    ).agg(F.min("place"))
    first_occurrences = first_occurrences.selectExpr(
        "`min(place)` AS place", "false AS seen"
    )
    flagged_df = sorted_df.join(first_occurrences, "place", "left").fillna(
        {"seen": True}
    )
    chunks = materialize(
        _aggregate_chunk_rows(
            flagged_df.withColumn("piece", expr(f"place div {piece_rows}"))
        )
    )

    chunk_window = Window.partitionBy("conversation").orderBy("piece")
    end_marker = when(lead("piece").over(chunk_window).isNull(), END).otherwise("")
    boundaries = chunks.select(
        *_CHUNK_KEYS,
        end_marker.alias("ending"),
        lag(expr("right(initials, 1)"), default="")
        .over(chunk_window)
        .alias("initial_before"),
        lag(array_max("rows.turn")).over(chunk_window).alias("turn_before"),
    )
    chunks = chunks.join(materialize(boundaries), _CHUNK_KEYS).withColumns(
        {
            "shape": concat("shape", "ending"),
            "initials": concat("initial_before", "initials"),
        }
    )
    candidates = _apply_row_udf(
        lambda shape: _encode_candidates(find_shape_repairs(shape, costs)),
        _CANDIDATES_SCHEMA,
        "shape",
    )
    boundary_states = _select_boundary_states(
        chunks.select(*_CHUNK_KEYS, candidates.alias("offers"))
    )
    return chunks.join(boundary_states, _CHUNK_KEYS).withColumn("whole", lit(False))


def _select_boundary_states(chunks: DataFrame) -> DataFrame:
    """Return the ``entry`` and ``exit`` of the candidate selected from each chunk's ``offers``."""
    run_candidates = sort_array(collect_list(struct("piece", "offers"))).alias(
        "offered"
    )
    if (
        chunks.groupBy("conversation")
        .count()
        .where(col("count") > RUN_PIECES)
        .isEmpty()
    ):
        runs = chunks.groupBy("conversation").agg(run_candidates)
        runs = runs.withColumns({"entry": lit(OPENING), "exit": lit(CLOSED)})
    else:
        runs = chunks.groupBy("conversation", expr(f"piece div {RUN_PIECES}")).agg(
            run_candidates
        )
        runs = materialize(runs.toDF(*_CHUNK_KEYS, "offered"))
        combined = _apply_row_udf(
            lambda run: _encode_candidates(_combine_chunk_repairs(run)),
            _CANDIDATES_SCHEMA,
            "offered",
        )
        runs = runs.join(
            _select_boundary_states(
                runs.select(*_CHUNK_KEYS, combined.alias("offers"))
            ),
            _CHUNK_KEYS,
        )
    selected = _apply_row_udf(
        _select_candidates, _STATES_SCHEMA, "offered", "entry", "exit"
    )
    return runs.select("conversation", inline(selected))


def _aggregate_chunk_rows(flagged_df: DataFrame) -> DataFrame:
    """Collect each chunk's sorted ``rows`` with their faults, its ``initials`` and ``shape``."""
    trimmed = rtrim("text", lit(whitespace))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    fault = (
        when(trimmed == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~is_complete, TRUNCATED)
    )
    first_letter = substring("role", 1, 1)
    initial = when(first_letter.isin(*"sua"), first_letter).otherwise(OTHER_ROLE)
    symbol = expr(
        f"CASE WHEN fault IS NULL THEN initial WHEN fault = '{TRUNCATED}' THEN upper(initial)"
        f" ELSE '{MUST_GO}' END AS symbol"
    )
    row = struct("turn", "role", "text", "seen", "fault", "initial", symbol)
    return (
        flagged_df.withColumns({"fault": fault, "initial": initial})
        .groupBy(*_CHUNK_KEYS)
        .agg(sort_array(collect_list(row)).alias("rows"))
        .withColumn("initials", array_join("rows.initial", ""))
        .withColumn("shape", array_join("rows.symbol", ""))
    )


def _apply_repairs(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    def build_repaired_turn(step: Column) -> Column:
        row = get("rows", step.row)
        role = coalesce(step.role, row.role)
        text = coalesce(row.text, lit(""))
        return struct(role.alias("role"), text.alias("text"), row.turn.alias("turn"))

    turn_numbers = array_distinct(
        array_compact(array_append("rows.turn", col("turn_before")))
    )
    counts = {
        "gaps": zeroifnull(
            array_max(turn_numbers) - array_min(turn_numbers) + 1 - size(turn_numbers)
        ),
        **{
            name: expr(f"size(filter(rows.fault, fault -> fault = '{name}'))")
            for name in FAULTS
        },
        "illegal": regexp_count("initials", lit(_ILLEGAL_TRANSITION_PATTERN)),
        "cost": col("repair.cost"),
    }
    return chunks.withColumn("repair", _build_edits_column(costs)).select(
        "conversation.conv_id",
        "piece",
        "whole",
        transform("repair.steps", build_repaired_turn).alias("turns"),
        *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS),
        "repair.audit",
    )


def _build_edits_column(costs: EditCosts) -> Column:
    result_ddl = "struct<cost: bigint, audit: string, steps: array<struct<row: int, role: string>>>"
    compute_edits = partial(_compute_edits, costs)
    return _apply_row_udf(
        compute_edits, result_ddl, "shape", "entry", "exit", remember=_SHAPE_CACHE_SIZE
    )


def _compute_edits(costs: EditCosts, shape: str, entry: int, exit: int) -> tuple:
    repair = next(
        repair
        for repair in find_shape_repairs(shape, costs, entry)
        if repair.exit == exit
    )
    return repair.cost, repair.audit, list(iter_repaired_turns(shape, repair))


def _encode_candidates(repairs: Iterable[Repair]) -> list[Repair]:
    """Encode repairs as candidates, replacing each audit with one order-preserving letter."""
    sorted_repairs = sorted(repairs, key=lambda repair: repair.audit)
    return [
        repair._replace(audit=ascii_lowercase[rank])
        for rank, repair in enumerate(sorted_repairs)
    ]


def _combine_chunk_repairs(run: list[dict]) -> Iterator[Repair]:
    return find_min_cost_repairs(
        [[Repair(**candidate) for candidate in chunk["offers"]] for chunk in run]
    )


def _select_candidates(run: list[dict], entry: int, exit: int) -> list[dict]:
    best = next(
        repair
        for repair in _combine_chunk_repairs(run)
        if (repair.entry, repair.exit) == (entry, exit)
    )
    return [
        {"piece": chunk["piece"], **chunk["offers"][ascii_lowercase.index(letter)]}
        for chunk, letter in zip(run, best.audit, strict=True)
    ]


def _apply_row_udf(
    function: Callable, result_ddl: str, *columns: Column | str, remember: int = 0
) -> Column:
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = lru_cache(remember)(function) if remember else function
        for batch in batches:
            values = (field.to_pylist() for field in batch.flatten())
            yield pa.array(map(row_func, *values), arrow_type, size=len(batch))

    return apply(struct(*columns))


def _reduce_chunks(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    conversations = groupby(chunks, itemgetter("conv_id"))
    reports = (
        {"conv_id": conv_id, **_build_report(group)} for conv_id, group in conversations
    )
    for rows in batched(reports, _REPORTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _build_report(chunks: Iterable[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for chunk in chunks:
        counts = {name: count + chunk[name] for name, count in counts.items()}
        audits.append(chunk["audit"])
        if chunk["lines"]:
            digest.update(separator + chunk["lines"])
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
