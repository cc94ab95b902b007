import re
from collections import Counter

from pyspark.sql import functions as F

from goalcast.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
    run_cascade,
)
from goalcast.llm.queries import quality_verdicts
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_dir, read_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Synthetic low-quality texts. Each violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": "only a few words",
    "repeated_words": f"{random_text(20, 1)} {random_text(20, 1)}",
    "repeated_lines": "\nmenu\n".join(random_text(8, seed) for seed in range(9)),
    "symbols": random_text(40, 1).replace(" ", "## "),
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(random_text(9, seed).replace(" ", "") for seed in range(12)),
    "digits": " ".join(map(str, range(1_000, 1_020))),
    "shouting": random_text(40, 1).upper(),
    "insults": f"idiot {random_text(40, 1)} loser",
}


def reference_metrics(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference(spark, tmp_path):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a " * 6,
        "ab c d e f a bc d e f",
        "x\n \nx\r\n \nx\n\n",
        "go " * 20_000,
    ]
    rows = [*read_sample_documents(), *edge_case_documents(), *enumerate(texts, 1_000)]
    verdicts = quality_verdicts(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    assert_same_rows(
        verdicts.drop_columns("kept"), [reference_metrics(*row) for row in rows]
    )
    assert not any(row["kept"] and row["base_failed"] for row in verdicts.to_pylist())


def test_verdicts_agree_with_quality_labels(spark):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, data_dir("sf0.01")).collect()
    }
    labels = [
        row for row in read_rows(data_dir("sf0.01"), "labels") if not row["toxic"]
    ]
    kept_by_label = {
        label: [
            verdicts[row["doc_id"]].kept for row in labels if row["quality"] == label
        ]
        for label in (0, 1)
    }
    assert sum(kept_by_label[1]) > 0.95 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) < 0.05 * len(kept_by_label[0])


def test_each_rule_rejects_its_example_in_forward_and_reverse_order(spark):
    docs = with_clashing_columns(
        create_documents_df(
            spark, enumerate([*LOW_QUALITY_TEXTS.values(), random_text(50, 1)])
        )
    )
    for rules in (RULES, RULES[::-1]):
        assert [
            row.rejected_by for row in sorted(run_cascade(docs, rules).collect())
        ] == [*LOW_QUALITY_TEXTS, None]
    assert (
        drop_low_quality(docs).collect()
        == docs.filter(F.col("doc_id") == len(LOW_QUALITY_TEXTS)).collect()
    )


def test_insult_rule_matches_whole_words_ignoring_case_and_punctuation(spark):
    # The abusive text is synthetic test data.
    suffixes = [
        '"Idiot!" LOSER.',
        "stupid,pathetic",
        "dumbbell closer",
        "Trash, trash.",
    ]
    docs = create_documents_df(
        spark, enumerate(f"{random_text(40, 1)} {suffix}" for suffix in suffixes)
    )
    assert [row.rejected_by for row in sorted(run_cascade(docs, RULES).collect())] == [
        "insults",
        "insults",
        None,
        None,
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    unreachable_rule = Rule(
        "unreachable", lambda metric: F.assert_true(metric("n_words") > 99).isNull()
    )
    assert (
        run_cascade(
            create_documents_df(spark, [(1, "short")]), [RULES[0], unreachable_rule]
        )
        .first()
        .rejected_by
        == "too_short"
    )


def test_rules_are_ordered_by_rejections_per_second(spark):
    noop_rule = Rule("never", lambda metric: metric("n_repeat_words") < 0)
    docs = create_documents_df(
        spark, [(i, random_text(5 if i % 4 == 0 else 50, i)) for i in range(40)]
    )
    profiles = profile_rules(docs, [noop_rule, RULES[0]])
    assert [(profile.rule.name, profile.rejected_share) for profile in profiles] == [
        ("too_short", 0.25),
        ("never", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
