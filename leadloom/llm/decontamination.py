"""Finding benchmark passages in a corpus through a positional inverted index.

The index has one posting ``(term, document, position)`` per word. A window of a benchmark item is
looked up like a phrase in a search engine: the postings of its rarest term, less that term's offset
in the window, are the only places where it can start. These are intersected with the adjusted
postings of the next rarest term, and the few that are left are checked against those of all terms.

All windows are looked up at once, and the starts in a block of 64 positions are the bits of one
number. A posting thus makes at most two rows, however many windows share its term, and a start
meets its windows only at the end. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    asc_nulls_first,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from leadloom.errors import InputError
from leadloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    broadcast_if_small,
    document_key,
)
from leadloom.llm.spans import merge_spans, coalesce_spans, total_span_length
from leadloom.llm.words import terms
from leadloom.sources.scratch import materialize, materialize_with_metrics

# Every document ends in this term, whose position is therefore the document's length.
END = ""

# The starts in a block are the bits of one bigint, and so are the offsets of a term.
BLOCK_POSITIONS = 64

_BITMAP_FILTER_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_percent: int = 5,
    slop: int = 2,
) -> DataFrame:
    """Report for each document which items of ``benchmark (item_id, text)`` it quotes, and where.

    See :func:`match_windows` for what matches. The new columns are:

    * ``n_words``: the document's terms
    * ``hits`` and ``n_hit``: the merged spans of terms inside exact matches, and their length
    * ``item_ids``: the items with an exact match, sorted
    * ``near_item_ids``: the items with proximity matches only, which are quotes with words put in
    * ``contaminated``: whether there are hits, on at least ``min_percent`` of the terms

    A null or empty text, in either table, has no terms and matches nothing. An item without an id
    still hits, but is not listed. Repeated items count once.
    """
    wanted = benchmark.select(explode(terms("text")).alias("term"))
    postings = build_inverted_index(docs, wanted)
    matches = materialize(match_windows(postings, benchmark, width, slop))

    lengths = postings.where(col("term") == END).groupBy(DOCUMENT_KEY)
    lengths = lengths.agg(F.max("position").cast("bigint").alias("n_words"))
    hits = merge_spans(
        matches.where("exact").select(DOCUMENT_KEY, "start", "end"),
        DOCUMENT_KEY,
        "hits",
    )
    quoted = sort_array(collect_set(when(col("exact"), col("item_id"))))
    near = array_except(sort_array(collect_set("item_id")), quoted)
    items = matches.groupBy(DOCUMENT_KEY).agg(
        quoted.alias("item_ids"), near.alias("near_item_ids")
    )

    n_hit = col("n_hit")
    results = (
        lengths.join(hits, DOCUMENT_KEY, "left")
        .join(items, DOCUMENT_KEY, "left")
        .withColumns(
            {ids: coalesce(ids, array()) for ids in ("item_ids", "near_item_ids")}
        )
        .withColumn("hits", coalesce_spans("hits"))
        .withColumn("n_hit", total_span_length("hits"))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )
    return join_results(docs, results, document_key())


def build_inverted_index(docs: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Store the postings of a corpus: those of all terms, or of the ``term`` values of ``wanted``.

    A full index serves any later benchmark without another pass over the texts.
    """
    postings = docs.select(document_key().alias(DOCUMENT_KEY), "text").select(
        DOCUMENT_KEY,
        posexplode(array_append(terms("text"), END)).alias("position", "term"),
    )
    if wanted is not None:
        ending = docs.sparkSession.range(1).select(lit(END))
        vocabulary = materialize(wanted.select("term").union(ending).distinct())
        postings = postings.join(broadcast_if_small(vocabulary), "term", "left_semi")
    return materialize(postings)


def match_windows(
    postings: DataFrame, benchmark: DataFrame, width: int = 13, slop: int = 0
) -> DataFrame:
    """Each occurrence of a window of an item: ``(document, item_id, start, end, exact)``.

    A window is ``width`` consecutive terms of an item, or all terms of a shorter one. It occurs at
    ``start`` if its first term stands there and the others follow in order, with at most ``slop``
    other terms between them in all. The match is ``exact``, a phrase match, if there are none.
    """
    if width < 1 or slop < 0 or width + slop > BLOCK_POSITIONS:
        raise InputError(
            f"width from 1 and slop from 0 may add up to {BLOCK_POSITIONS}"
        )
    windows = materialize(_extract_windows(benchmark, width))
    phrases, lengths = materialize_with_metrics(
        windows.select("terms")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id()),
        collect_set(size("terms")),
    )
    phrases = phrases.withColumn("length", size("terms"))
    blocks = materialize(find_candidate_starts(postings, phrases, width, slop))
    spans = _build_candidate_spans(blocks, postings, width + slop)

    # Cut into slop + 1 runs, a window has a run n that stands unbroken and n positions late.
    run = explode(sequence(lit(0), lit(slop)))
    runs = phrases.withColumn("run", run).select(
        "phrase", "terms", _hash_term_run("terms", "0", slop)
    )
    fitting = (
        spans.withColumn("length", explode(lit(list(lengths)).cast("array<int>")))
        .withColumn("run", run)
        .select(DOCUMENT_KEY, "start", "span", _hash_term_run("span", "run", slop))
        .join(broadcast_if_small(materialize(runs)), "run_key")
    )
    return (
        fitting.withColumn("n_used", explode(_match_span_length(slop)))
        .selectExpr(
            DOCUMENT_KEY,
            "phrase",
            "start",
            "start + n_used end",
            "n_used = size(terms) exact",
        )
        .distinct()
        .join(
            materialize(windows.join(phrases, "terms").select("item_id", "phrase")),
            "phrase",
        )
        .select(DOCUMENT_KEY, "item_id", "start", "end", "exact")
    )


def find_candidate_starts(
    postings: DataFrame, phrases: DataFrame, width: int, slop: int
) -> DataFrame:
    """Each ``block`` of a document, with the ``starts`` that two rarest terms of a phrase agree on.

    The phrases with one rarest term are a *family*, and the two terms must agree on that as well.
    """
    roles = {"first": "rarity = 1", "second": "rarity = least(2, length)"}
    # An offset is a bit counted from the top, and the slop lets a term stand further on as well.
    marks = {
        "offsets": f"shiftrightunsigned(shiftleft(-1L, {63 - slop}), offset)",
        "families": "shiftleft(1L, hash(rarest_term))",
    }
    anchors = (
        _rank_terms_by_rarity(phrases, postings).where("rarity <= 2").groupBy("term")
    )
    anchors = anchors.agg(
        *(
            expr(f"bit_or(if({is_role}, {bits}, 0L)) AS {role}_{mark}")
            for role, is_role in roles.items()
            for mark, bits in marks.items()
        )
    )
    adjusted = (
        f"bit_or(if(late < 0, shiftrightunsigned({role}_offsets, -late),"
        f" shiftleft({role}_offsets, late)))"
        for role in roles
    )
    return (
        _explode_postings_by_block(
            postings.join(broadcast_if_small(materialize(anchors)), "term"),
            width + slop,
        )
        .withColumn("late", col("position") - BLOCK_POSITIONS * (col("block") + 1) + 1)
        .groupBy(DOCUMENT_KEY, "block")
        .agg(
            expr(" & ".join(adjusted)).alias("starts"),
            expr("bit_or(first_families) & bit_or(second_families) AS families"),
        )
        .where("starts != 0 AND families != 0")
        .drop("families")
    )


def _extract_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The distinct windows of each item, as arrays of ``terms``."""
    items = benchmark.select("item_id", terms("text").alias("terms")).where(
        "size(terms) > 0"
    )
    firsts = sequence(lit(1), greatest(size("terms") - width + 1, lit(1)))
    cut = transform(firsts, lambda first: F.slice("terms", first, width))
    return items.select("item_id", explode(cut).alias("terms")).distinct()


def _rank_terms_by_rarity(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """Each phrase's terms with their ``offset``, numbered from the shortest list of postings.

    A phrase with a term that has no postings is left out.
    """
    slots = phrases.select(
        "phrase", "length", posexplode("terms").alias("offset", "term")
    )
    by_rarity = Window.partitionBy("phrase").orderBy(asc_nulls_first("count"), "offset")
    return (
        slots.join(materialize(postings.groupBy("term").count()), "term", "left")
        .withColumn("rarity", row_number().over(by_rarity))
        .withColumns(
            {f"rarest_{n}": F.first(n).over(by_rarity) for n in ("term", "count")}
        )
        .where("rarest_count > 0")
    )


def _explode_postings_by_block(postings: DataFrame, span_positions: int) -> DataFrame:
    """Repeat each posting for the one or two blocks in which a span that holds it can start."""
    earliest = f"greatest(position - {span_positions - 1}, 0)"
    blocks = f"sequence(int({earliest} div {BLOCK_POSITIONS}), int(position div {BLOCK_POSITIONS}))"
    return postings.withColumn("block", expr(f"explode({blocks})"))


def _build_candidate_spans(
    blocks: DataFrame, postings: DataFrame, span_positions: int
) -> DataFrame:
    """Each possible ``start`` and the ``span`` of terms from there on, null if not indexed."""
    first = f"{BLOCK_POSITIONS} * block"
    last = BLOCK_POSITIONS - 1
    set_bits = expr(f"filter(sequence(0, {last}), n -> getbit(starts, n) = 1)")
    return (
        _explode_postings_by_block(
            _prefilter_postings(postings, blocks), span_positions
        )
        .join(blocks, [DOCUMENT_KEY, "block"])
        .groupBy(DOCUMENT_KEY, "block", "starts")
        .agg(expr("map_from_entries(collect_set((position, term))) AS term_at"))
        .withColumn(
            "laid_out",
            expr(
                f"transform(sequence(0, {last + span_positions}), n -> term_at[{first} + n])"
            ),
        )
        .withColumn("n", explode(set_bits))
        .selectExpr(
            DOCUMENT_KEY,
            f"{first} + n start",
            f"slice(laid_out, n + 1, {span_positions}) span",
        )
        .where("span[0] IS NOT NULL")
    )


def _prefilter_postings(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """The postings in some blocks or just after them, and a few more.

    Hashed into a fixed number of bits, the blocks are a filter of bounded size that keeps most
    other postings out of the shuffle.
    """

    def word_and_bit(block: str) -> tuple[Column, Column]:
        hashed = f"xxhash64({DOCUMENT_KEY}.digest, int({block}))"
        word = f"pmod(shiftright({hashed}, 6), {_BITMAP_FILTER_WORDS})"
        return expr(word), expr(f"shiftleft(1L, int({hashed} & 63))")

    word, bit = word_and_bit("near")
    marked = blocks.withColumn("near", expr("explode(array(block, block + 1))"))
    marked = marked.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    word, bit = word_and_bit(f"position div {BLOCK_POSITIONS}")
    is_marked = (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0)
    return postings.join(broadcast(marked), is_marked, "left_semi")


def _hash_term_run(terms: str, delay: str, slop: int) -> Column:
    """A hash of the first of some terms and of their ``run``, for a window of some ``length``."""
    start, end = (
        f"int(length * {number} div {slop + 1})" for number in ("run", "(run + 1)")
    )
    unbroken = f"slice({terms}, {start} + {delay} + 1, {end} - {start})"
    return expr(f"xxhash64(length, run, {terms}[0], {unbroken}) AS run_key")


def _match_span_length(slop: int) -> Column:
    """How many positions of ``span`` hold all ``terms`` in order, in a list; empty if too many."""
    return expr(f"""aggregate(
            slice(span, 1, size(terms) + {slop}),
            (0 AS n_found, 0 AS n_used),
            (seen, term) -> if(seen.n_found = size(terms), seen, (
                seen.n_found + int(term <=> terms[seen.n_found]) AS n_found,
                seen.n_used + 1 AS n_used)),
            seen -> array_repeat(seen.n_used, int(seen.n_found = size(terms))))""")
