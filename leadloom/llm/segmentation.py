"""Word segmentation of concatenated names, such as hostnames."""

import json
import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    substring,
)

from leadloom.llm.vocabularies import WORD_VOCABULARY_FILE, read_vocabulary
from leadloom.sources.scratch import materialize

# Maximum length of the word prefix used as the join key between names and candidate words.
_KEY_LETTERS = 16

# Costs are integer millionths of a nat, so equally likely segmentations tie exactly.
_COST_UNITS = 1_000_000
_UNKNOWN_LETTER_COST = round(_COST_UNITS * math.log(10))

# Public vocabulary counts are scaled to sum to the corpus word count plus this many words.
_PUBLIC_WORDS = 1_000_000
_END_OF_WORD_MARKER = "</w>"


def extract_alpha_tokens(text: Column | str) -> Column:
    """Extract the runs of letters from a text as lowercase tokens."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def add_tokenizer_vocabulary(
    word_counts: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Add a public tokenizer's whole words to ``(word, count)``, with counts from Zipf's law."""
    token_ids = json.loads(read_vocabulary(vocabulary_file, WORD_VOCABULARY_FILE))[
        "model"
    ]["vocab"]
    ranks = {
        token.removesuffix(_END_OF_WORD_MARKER): n
        for token, n in token_ids.items()
        if _END_OF_WORD_MARKER in token
    }
    weights = {word: 1 / (rank + 1) for word, rank in ranks.items() if word.isalpha()}
    scale = (_total_word_count(word_counts) + _PUBLIC_WORDS) / sum(weights.values())
    counts = [math.ceil(scale * weight) for weight in weights.values()]
    tokenizer_counts = word_counts.sparkSession.createDataFrame(
        pa.table({"word": list(weights), "n": counts})
    )
    combined = word_counts.select("word", "count").union(tokenizer_counts)
    return materialize(combined.groupBy("word").agg(F.sum("count").alias("count")))


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words`` using Viterbi and ``word_counts (word, count)``.

    An unknown word has the probability of a word seen once, divided by ten for each letter. Ties
    go to the segmentation whose words sort first. Names and words may have any length. Each name is
    joined only to its candidate words, so the vocabulary may have any size.
    """
    word_cost = round(
        _COST_UNITS * math.log(1 + max(_total_word_count(word_counts), 1))
    )
    # Use a digest as the key to avoid repeating the full name in every exploded row.
    names = (
        names.where("name != ''")
        .selectExpr("name", "unhex(md5(name)) AS digest")
        .distinct()
    )
    substrings_expr = f"regexp_extract_all(name, '(?=(.{{1,{_KEY_LETTERS}}}))')"
    prefixes = (
        names.selectExpr("digest", f"explode({substrings_expr}) AS s")
        .selectExpr(
            "digest",
            "explode(transform(sequence(1, length(s)), n -> left(s, n))) AS key",
        )
        .distinct()
    )
    cost = word_cost - F.round(_COST_UNITS * log("count")).cast("bigint")
    vocabulary = word_counts.where("count > 0").select(
        substring("word", 1, _KEY_LETTERS).alias("key"),
        struct("word", cost).alias("entry"),
    )
    lexicons = prefixes.join(vocabulary, "key").groupBy("digest")
    lexicons = lexicons.agg(map_from_entries(collect_list("entry")).alias("costs"))

    @arrow_udf("array<string>")
    def segment_udf(name_batch: pa.Array, cost_batch: pa.Array) -> pa.Array:
        pairs = zip(name_batch.to_pylist(), cost_batch.to_pylist(), strict=True)
        words = [
            _viterbi_segment(name, dict(costs or []), word_cost)
            for name, costs in pairs
        ]
        return pa.array(words, pa.list_(pa.string()))

    with_costs = names.join(lexicons, "digest", "left")
    return with_costs.select("name", segment_udf("name", "costs").alias("words"))


def _viterbi_segment(name: str, costs: Mapping[str, int], word_cost: int) -> list[str]:
    """Run Viterbi right to left. ``best[start]`` holds the suffix's cost and its first word's end."""
    lengths = set(map(len, costs))
    best = [(0, len(name))] * (len(name) + 1)
    best_unknown = (word_cost, len(name))
    for start in reversed(range(len(name))):
        cost, end = min(best_unknown, (word_cost + best[start + 1][0], start + 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, end)
        matches = costs.keys() & {name[start : start + length] for length in lengths}
        candidates = (
            (costs[word] + best[start + len(word)][0], start + len(word))
            for word in matches
        )
        best[start] = min([best_unknown, *candidates])
    words, start = [], 0
    while start < len(name):
        words.append(name[start : best[start][1]])
        start = best[start][1]
    return words


def _total_word_count(word_counts: DataFrame) -> int:
    return word_counts.agg(F.sum("count")).first()[0] or 0
