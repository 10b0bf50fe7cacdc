import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from leadloom import InputError
from leadloom.llm import queries
from leadloom.llm.segmentation import segment_names, add_tokenizer_vocabulary
from leadloom.llm.url_labels import is_thin_page, label_hosts, build_seed_labels
from leadloom.llm.urls import count_page_words, filter_urls
from tests import plain
from tests.llm import corpus

# All URLs and pages in this module are synthetic test data.
PAGE_SCHEMA = "url string, html string"
LABEL_SCHEMA = "url string, blocked boolean"
WORD_COUNT_SCHEMA = "word string, count bigint"

URL_RULE_CASES = [
    ("http://a.net/x", "a.net", "/x", "net/"),
    (
        "HTTP://WWW.Example.NET/en/1?q=/de/#x",
        "www.example.net",
        "/en/1",
        "example.net/en/",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("x://example.com/de/#a://b", "example.com", "/de/", "example.com/de/"),
    ("x://example.com/de/#a://b", "example.com", "/de/", "example.com/de/"),
    ("://org/fr/a\nb", "org", "/fr/a\nb", "org/fr/"),
    ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/"),
    ("http://a.net", "a.net", "", None),
    ("http://a.net?/", "a.net", "", None),
    ("http://a.net:80/", "a.net:80", "/", None),
    ("http://ÉA.planet/", "Éa.planet", "/", None),
    ("http://10.0.0.1/", "10.0.0.1", "/", None),
    ("http://" + "ab" * 5_000 + "/cd" * 5_000, "ab" * 5_000, "/cd" * 5_000, None),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def enumerate_splits(name):
    if not name:
        return [[]]
    return [
        [name[:n], *rest]
        for n in range(1, len(name) + 1)
        for rest in enumerate_splits(name[n:])
    ]


def test_segmentation_finds_maximum_likelihood_split(spark):
    rng = random.Random(1)

    def random_string(max_length):
        return "".join(rng.choices("abcé", k=rng.randint(1, max_length)))

    counts = {random_string(4): rng.randint(1, 500) for _ in range(30)}
    names = {random_string(9) for _ in range(60)}

    def cost(words):
        total = 1 + sum(counts.values())
        return -sum(
            math.log(counts.get(word, 10.0 ** -len(word)) / total) for word in words
        )

    names_df = plain.create_df(
        spark, [(name,) for name in [*names, *names, "", None]], "name string"
    )
    actual = dict(
        segment_names(
            names_df, plain.create_df(spark, counts.items(), WORD_COUNT_SCHEMA)
        ).collect()
    )
    assert actual.keys() == names
    for name, words in actual.items():
        assert "".join(words) == name
        assert cost(words) == pytest.approx(min(map(cost, enumerate_splits(name))))


def test_segmentation_handles_long_words_long_runs_and_ties(spark):
    word = "pseudopseudohypoparathyroidism"
    counts = [
        (word, 1_000),
        (word[:20] + "x", 5),
        *((w, 50) for w in "stone ab bc a c".split()),
    ]
    expected = {
        f"a{word}c": ["a", word, "c"],
        "stone" * 20: ["stone"] * 20,
        "abc": ["a", "bc"],
    }
    expected["z" * 90 + "stone"] = ["z" * 90, "stone"]
    names_df = plain.create_df(spark, [(name,) for name in expected], "name string")
    assert (
        dict(
            segment_names(
                names_df, plain.create_df(spark, counts, WORD_COUNT_SCHEMA)
            ).collect()
        )
        == expected
    )


def test_first_rule_wins_among_equal_length_matches(spark):
    pages = plain.create_df(spark, [("http://a.test/ab", None)], PAGE_SCHEMA)
    rules = {"test/ab": "block", "a.test/": "allow"}
    verdicts_df = filter_urls(
        pages,
        rules,
        *(
            plain.create_df(spark, [], schema)
            for schema in (WORD_COUNT_SCHEMA, LABEL_SCHEMA)
        ),
    )
    assert plain.rows(verdicts_df, "rule", "verdict") == [("test/ab", "block")]


def test_rules_match_subdomains_and_longest_match_wins(spark):
    pages = corpus.with_extra_columns(
        plain.create_df(
            spark, [(case[0], None) for case in URL_RULE_CASES], PAGE_SCHEMA
        )
    )
    labels = plain.create_df(spark, [], LABEL_SCHEMA)
    rows = corpus.collect_and_check_columns(
        filter_urls(pages, queries.URL_RULES, count_page_words(pages), labels)
    )
    assert corpus.to_multiset(rows, "url", "host", "path", "rule") == Counter(
        URL_RULE_CASES
    )
    assert all(row.verdict == queries.URL_RULES.get(row.rule, "allow") for row in rows)


def test_classifies_unseen_hosts_using_words_from_labeled_urls(spark):
    spam_words = ["lucky", "jackpot", "bonus", "spins"]
    benign_words = ["city", "library", "garden", "school"]
    labels = [
        (f"http://{a}{b}.test/{b}", vocab is spam_words)
        for vocab in (spam_words, benign_words)
        for a in vocab
        for b in vocab
    ]
    labels = plain.create_df(
        spark, [*labels, (None, True), ("x", None)], "url string, blocked boolean"
    )
    urls = ["bonusluckyspins.test/", "gardencityschool.test/", "q.test/jackpot"]
    pages = plain.create_df(
        spark, [(f"http://{url}", None) for url in urls], PAGE_SCHEMA
    )
    counts = plain.create_df(
        spark,
        [(word, 50) for word in (*spam_words, *benign_words, "test")],
        WORD_COUNT_SCHEMA,
    )
    actual = plain.rows(
        filter_urls(pages, {}, counts, labels), "words", "verdict", "block_score"
    )
    word_log_odds = math.log((12 / 65 + 1 / 130) / (1 / 130))
    assert actual == [
        (
            ["bonus", "lucky", "spins", "test"],
            "block",
            pytest.approx(3 * word_log_odds),
        ),
        (
            ["garden", "city", "school", "test"],
            "allow",
            pytest.approx(-3 * word_log_odds),
        ),
        (["q", "test", "jackpot"], "block", pytest.approx(word_log_odds)),
    ]


def test_count_page_words_ignores_markup_and_handles_long_pages(spark):
    html = (
        '<p class="x">Red &amp; red</p><script>var a = "</p>";</script>road ' * 20_000
        + "<b"
    )
    pages = plain.create_df(
        spark, [("http://big-road.runtogether.test/", html)], PAGE_SCHEMA
    )
    assert dict(count_page_words(pages).collect()) == {
        "red": 40_000,
        "road": 20_001,
        "big": 1,
    }


def test_empty_input_and_invalid_rule_verdict(spark):
    pages = plain.create_df(spark, [], PAGE_SCHEMA)
    counts = count_page_words(pages)
    labels = label_hosts(pages, is_thin_page("html"))
    assert (
        filter_urls(pages, queries.URL_RULES, counts, labels)
        .select("verdict")
        .collect()
        == []
    )
    with pytest.raises(InputError):
        filter_urls(pages, {"net/": "maybe"}, counts, labels)


@pytest.fixture(scope="module")
def public_words(spark):
    return add_tokenizer_vocabulary(plain.create_df(spark, [], WORD_COUNT_SCHEMA))


def test_seed_labels_classify_hosts_using_all_words(spark, public_words):
    allowed = "www.threads.com adult-education.edu essexroads.org freecourses.org qzx.io".split()
    blocked = [
        "jackpotbonus.biz",
        "bestpokerbets.com",
        "buycheappills.net",
        "hotxxxcams.tv",
    ]
    pages = plain.create_df(
        spark, [(f"http://{host}/", None) for host in allowed + blocked], PAGE_SCHEMA
    )
    verdicts_df = filter_urls(pages, {}, public_words, build_seed_labels(spark))
    assert plain.column(verdicts_df.where("verdict = 'block'"), "host") == sorted(
        blocked
    )


def test_page_derived_labels_generalize_to_held_out_hosts(spark, public_words):
    rng = random.Random(1)
    spam_words = "coupon deal promo winner crypto bargain gift reward".split()
    benign_words = "river library museum garden school theatre council journal".split()
    neutral_words = "best online daily world blue first".split()

    def generate_host(is_spam):
        class_words, noise_words = (
            (spam_words, benign_words) if is_spam else (benign_words, spam_words)
        )
        return "".join(
            [
                rng.choice(class_words),
                *rng.choices(class_words * 4 + neutral_words * 3 + noise_words, k=2),
            ]
        )

    ground_truth = {f"{generate_host(n % 3 == 0)}.test": n % 3 == 0 for n in range(400)}
    test_hosts = list(ground_truth)[:120]
    train_hosts = list(ground_truth)[120:]
    pages = [
        (
            f"http://{host}/{n}",
            "Buy" if rng.random() < 0.9 * ground_truth[host] else corpus.SHARED,
        )
        for host in train_hosts
        for n in range(50)
    ]
    labels = label_hosts(
        plain.create_df(spark, [*pages, (None, None)], PAGE_SCHEMA),
        is_thin_page("html"),
    )
    test_df = plain.create_df(
        spark, [(f"http://{host}/", None) for host in test_hosts], PAGE_SCHEMA
    )
    predictions = filter_urls(test_df, {}, public_words, labels).collect()
    confusion_matrix = Counter(
        (ground_truth[row.host], row.verdict) for row in predictions
    )
    true_positives = confusion_matrix[True, "block"]
    assert true_positives / (true_positives + confusion_matrix[True, "allow"]) >= 0.9
    assert true_positives / (true_positives + confusion_matrix[False, "block"]) >= 0.9


def test_query_matches_reference_viterbi_and_naive_bayes(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    pages = queries.read_table(spark, sample_dir, "pages")
    assert len(rows) == pages.count()
    # In the sample data, a host is spam if and only if it contains a hyphen.
    classifier_verdicts = {
        ("-" in row.host, row.verdict) for row in rows if row.rule is None
    }
    assert classifier_verdicts == {(True, "block"), (False, "allow")}

    counts = dict(add_tokenizer_vocabulary(count_page_words(pages)).collect())
    total = 1 + sum(counts.values())

    @cache
    def viterbi(name):
        prefixes = (name[:n] for n in range(1, len(name) + 1))
        prefix_costs = (
            (-math.log(counts.get(prefix, 10.0 ** -len(prefix)) / total), prefix)
            for prefix in prefixes
        )
        paths = (
            (cost, prefix, *viterbi(name[len(prefix) :]))
            for cost, prefix in prefix_costs
        )
        candidates = [
            (round(cost + rest_cost, 9), [prefix, *rest])
            for cost, prefix, rest_cost, rest in paths
        ]
        return min(candidates, default=(0, []))

    def tokenize(text):
        return [
            word
            for name in re.findall("[a-z]+", text.lower())
            for word in viterbi(name)[1]
        ]

    labels = (
        label_hosts(pages, is_thin_page("html"))
        .union(build_seed_labels(spark))
        .collect()
    )
    n_hosts = Counter(blocked for _, blocked in labels)
    counts_by_label = {True: Counter(), False: Counter()}
    for url, blocked in labels:
        counts_by_label[blocked].update(tokenize(url.removeprefix("http://")))

    def likelihood(blocked, words):
        smoothing = 1 / (
            2 + counts_by_label[True].total() + counts_by_label[False].total()
        )
        word_probs = (
            counts_by_label[blocked][word] / (1 + counts_by_label[blocked].total())
            + smoothing
            for word in words
        )
        return (1 + n_hosts[blocked]) * math.prod(word_probs)

    for row in rows:
        words = tokenize(f"{row.host} {row.path}")
        odds = likelihood(True, words) / likelihood(False, words)
        assert (row.words, row.block_score) == (
            " ".join(words),
            pytest.approx(math.log(odds)),
        )
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if odds > 1 else "allow"
        )
