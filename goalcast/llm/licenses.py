"""Licence detection with a positional inverted index of rare words.

The first pass computes the document frequency of each key phrase word. Each phrase is then indexed by its words of
highest inverse document frequency, with their offsets. The second pass looks up only those rare words in each
document; where a phrase's postings imply the same start, the phrase is verified word for word. A template matches
where all its key phrases align on its position. A phrase always contains its own rare words, so the frequencies
affect performance but never the results. No text is shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalcast.llm.corpus import text_or_empty, with_struct_fields
from goalcast.llm.expressions import (
    ASCII_SEPARATORS,
    nested_literal,
    index_range,
    let,
    normalised_words,
    slice_array,
    named_struct,
)
from goalcast.llm.license_templates import TEMPLATES, Template

RARE_WORDS_PER_PHRASE = 2
SLACK_WORDS = 16


@dataclass(frozen=True)
class KeyPhrase:
    template: int
    offset: int
    words: tuple[str, ...]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = SLACK_WORDS
) -> DataFrame:
    """Detect licence notices in each document, adding `n_words`, `places`, `labels` and `score`.

    Words are compared with A-Z lowercased and ASCII punctuation removed. `places` lists every occurrence of a
    key phrase as (template, start): the template's index in `templates` and the phrase's zero-based word offset.
    `labels` are the sorted, distinct labels of the matching templates. Key phrases may deviate from their relative
    positions by `slack` words, but never by twice that. `score` is the largest fraction of a matching template's
    distinct words found near its match, or 0 if none matches.

    Each row's result depends only on its text, so duplicate rows and null ids are preserved. Null text is treated
    as empty. Existing columns with the same names as the added ones are overwritten.
    """
    phrases = [
        phrase
        for template_id, template in enumerate(templates)
        for phrase in _parse_key_phrases(template_id, template)
    ]
    postings = build_rare_word_index(
        phrases, compute_document_frequencies(docs, phrases)
    )

    def build_result(words: Column, occurrences: Column) -> Column:
        return let(
            _match_templates(words, occurrences, templates, phrases, slack),
            lambda matches: named_struct(
                n_words=F.size(words).cast("long"),
                places=F.transform(
                    occurrences,
                    lambda x: named_struct(template=x["template"], start=x["start"]),
                ),
                labels=F.sort_array(F.array_distinct(matches["label"])),
                score=F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
            ),
        )

    def scan(words: Column) -> Column:
        return let(
            _find_phrase_occurrences(words, phrases, postings),
            lambda occurrences: build_result(words, occurrences),
        )

    return with_struct_fields(docs, let(normalised_words(text_or_empty()), scan))


def compute_document_frequencies(
    docs: DataFrame, phrases: Sequence[KeyPhrase]
) -> dict[str, int]:
    """Count the documents containing each key phrase word. Collects at most one row per word to the driver."""
    vocabulary = nested_literal(
        sorted({word for phrase in phrases for word in phrase.words}), "array<string>"
    )
    words_df = docs.select(
        F.explode(
            F.array_intersect(normalised_words(text_or_empty()), vocabulary)
        ).alias("word")
    )
    return dict(words_df.groupBy("word").count().collect())


def build_rare_word_index(
    phrases: Sequence[KeyPhrase], frequencies: Mapping[str, int]
) -> dict[str, list[dict]]:
    """Map each phrase's rarest words, by document frequency, to their (phrase, offset) postings."""
    postings = defaultdict(list)
    for phrase_id, phrase in enumerate(phrases):
        by_frequency = sorted(
            enumerate(phrase.words),
            key=lambda entry: (frequencies.get(entry[1], 0), entry),
        )
        for offset, word in by_frequency[:RARE_WORDS_PER_PHRASE]:
            postings[word].append({"phrase": phrase_id, "offset": offset})
    return dict(postings)


def _words(text: str) -> list[str]:
    return re.findall(f"[^{ASCII_SEPARATORS}]+", text.encode().lower().decode())


def _parse_key_phrases(template_id: int, template: Template) -> list[KeyPhrase]:
    phrases = [
        KeyPhrase(
            template_id,
            len(_words(template.wording[: match.start()])),
            tuple(_words(match[0])),
        )
        for match in re.finditer(r"\[[^]]*]", template.wording)
    ]
    if not phrases or not all(phrase.words for phrase in phrases):
        raise ValueError(
            f"the template for {template.label} needs key phrases in square brackets"
        )
    return phrases


def _filter_by_vote_count(
    votes: Column, required_count: Callable[[Column], Column]
) -> Column:
    """Return the distinct votes that occur `required_count(vote)` times. Assumes no vote occurs more often."""
    return let(
        F.sort_array(votes),
        lambda sorted_votes: F.filter(
            sorted_votes,
            lambda vote, i: vote == F.get(sorted_votes, i + required_count(vote) - 1),
        ),
    )


def _find_phrase_occurrences(
    words: Column, phrases: Sequence[KeyPhrase], postings: Mapping[str, list[dict]]
) -> Column:
    """Return verified occurrences as (phrase, template, start, origin), where origin is the implied template start."""
    index = nested_literal(
        postings, "map<string, array<struct<phrase: int, offset: int>>>"
    )
    phrase_lookup = nested_literal(
        [vars(p) for p in phrases],
        "array<struct<template: int, offset: int, words: array<string>>>",
    )

    def get_votes(i: Column) -> Column:
        return F.transform(
            index[words[i]],
            lambda posting: named_struct(
                phrase=posting["phrase"], start=i - posting["offset"]
            ),
        )

    def get_phrase_words(vote: Column) -> Column:
        return phrase_lookup[vote["phrase"]]["words"]

    def is_exact_match(vote: Column) -> Column:
        return (vote["start"] >= 0) & (
            slice_array(words, vote["start"], F.size(get_phrase_words(vote)))
            == get_phrase_words(vote)
        )

    def to_occurrence(vote: Column) -> Column:
        phrase = phrase_lookup[vote["phrase"]]
        start = vote["start"]
        return named_struct(
            phrase=vote["phrase"],
            template=phrase["template"],
            start=start,
            origin=start - phrase["offset"],
        )

    rare_word_positions = F.filter(
        index_range(F.size(words)), lambda i: words[i].isin(list(postings))
    )
    votes = F.flatten(F.transform(rare_word_positions, get_votes))
    candidates = _filter_by_vote_count(
        votes,
        lambda vote: F.least(
            F.size(get_phrase_words(vote)), F.lit(RARE_WORDS_PER_PHRASE)
        ),
    )
    return F.transform(F.filter(candidates, is_exact_match), to_occurrence)


def _match_templates(
    words: Column,
    occurrences: Column,
    templates: Sequence[Template],
    phrases: Sequence[KeyPhrase],
    slack: int,
) -> Column:
    """Return each match's label and score. Each occurrence votes for the two overlapping zones containing its origin."""
    template_rows = [
        {
            "label": template.label,
            "words": _words(template.wording),
            "phrases": sum(p.template == template_id for p in phrases),
        }
        for template_id, template in enumerate(templates)
    ]
    template_lookup = nested_literal(
        template_rows,
        "array<struct<label: string, words: array<string>, phrases: int>>",
    )

    def get_zone_votes(occurrence: Column) -> Column:
        zone = F.floor(occurrence["origin"] / slack).cast("int")
        return F.array(
            *[
                named_struct(
                    template=occurrence["template"],
                    zone=zone - k,
                    phrase=occurrence["phrase"],
                )
                for k in (0, 1)
            ]
        )

    def score_match(match: Column) -> Column:
        template = template_lookup[match["template"]]
        start = F.greatest((match["zone"] - 1) * slack, F.lit(0))
        context = slice_array(words, start, F.size(template["words"]) + 4 * slack)
        coverage = F.size(F.array_intersect(template["words"], context)) / F.size(
            F.array_distinct(template["words"])
        )
        return named_struct(label=template["label"], score=coverage)

    distinct_votes = let(
        F.sort_array(F.flatten(F.transform(occurrences, get_zone_votes))),
        lambda sorted_votes: F.filter(
            sorted_votes, lambda vote, i: ~vote.eqNullSafe(F.get(sorted_votes, i - 1))
        ),
    )
    votes = F.transform(
        distinct_votes,
        lambda vote: named_struct(template=vote["template"], zone=vote["zone"]),
    )
    return F.transform(
        _filter_by_vote_count(
            votes, lambda vote: template_lookup[vote["template"]]["phrases"]
        ),
        score_match,
    )
