"""Keyword filter evaluation, candidate keyword discovery and relevance scoring."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotunda.functions.bills import bill_text
from rotunda.functions.text import (
    any_of,
    contains_any,
    drop_redundant_keywords,
    fold_case,
    count_word_prefix_matches,
    words,
)
from rotunda.keys import BILL_KEY
from rotunda.operators.ranking import top_n_per_key
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sinks.scratch import materialize
from rotunda.sources.archive import current_positions

# Standard BM25 parameters: k1 controls term frequency saturation, b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def compute_keyword_contribution(
    bills: DataFrame, keywords: Sequence[str] = CLIMATE_KEYWORDS
) -> DataFrame:
    """Count the bills each keyword matches, including sole, mid-word-only and case-missed matches."""
    text = F.col("text")
    match_flags = F.array(*(text.contains(keyword) for keyword in keywords))
    flagged_bills = bills.withColumn("text", bill_text()).withColumns(
        {"folded": fold_case(text), "found": match_flags}
    )
    is_sole_match = F.array_size(F.array_remove("found", False)) == 1

    def build_conditions(index: int, keyword: str) -> dict[str, Column]:
        is_match = F.col("found")[index]
        return {
            "matched_bills": is_match,
            "passed_bills": is_match & F.col("is_passed"),
            "sole_bills": is_match & is_sole_match,
            "inside_word_bills": is_match
            & (count_word_prefix_matches(text, keyword) == 0),
            "case_missed_bills": ~is_match & F.col("folded").contains(keyword),
        }

    conditions = {
        keyword: build_conditions(index, keyword)
        for index, keyword in enumerate(keywords)
    }
    return _count_conditions_by_name(flagged_bills, "keyword", conditions)


def evaluate_keyword_rules(
    bills: DataFrame, positions: DataFrame, keywords: Sequence[str] = CLIMATE_KEYWORDS
) -> DataFrame:
    """Evaluate the keyword filter and three variants against the organization's own labels."""
    label = F.col("judged_climate")
    labeled_bills = bills.join(
        current_positions(positions).filter(label.isNotNull()), list(BILL_KEY)
    )
    rules = {
        "exact": contains_any(bill_text(), keywords),
        "title_only": contains_any("title", keywords),
        "any_case": contains_any("folded", keywords),
        "word_start": any_of(
            count_word_prefix_matches("folded", k) > 0
            for k in drop_redundant_keywords(keywords)
        ),
    }
    predictions = labeled_bills.withColumn(
        "folded", fold_case(bill_text())
    ).withColumns(rules)
    confusion_conditions = {
        rule: {
            "true_positives": F.col(rule) & label,
            "false_positives": F.col(rule) & ~label,
            "false_negatives": ~F.col(rule) & label,
            "true_negatives": ~F.col(rule) & ~label,
        }
        for rule in rules
    }
    true_positives = F.col("true_positives")
    return _count_conditions_by_name(
        predictions, "rule_name", confusion_conditions
    ).withColumns(
        {
            "precision": F.try_divide(
                true_positives, true_positives + F.col("false_positives")
            ),
            "recall": F.try_divide(
                true_positives, true_positives + F.col("false_negatives")
            ),
        }
    )


def find_candidate_keywords(
    bills: DataFrame,
    keywords: Sequence[str] = CLIMATE_KEYWORDS,
    limit: int = 100,
    min_letters: int = 4,
    min_bills: int = 5,
) -> DataFrame:
    """Find the new terms that best distinguish bills matching the keywords from all other bills."""
    term = F.explode(F.array_distinct(words(bill_text()))).alias("term")
    terms = bills.select("is_climate", term).filter(F.length("term") >= min_letters)
    doc_frequencies = terms.groupBy("term").agg(
        F.count_if("is_climate").alias("climate_bills"),
        F.count_if(~F.col("is_climate")).alias("other_bills"),
    )
    is_candidate = F.when(
        F.col("climate_bills") >= min_bills, ~contains_any("term", keywords)
    )
    ratio = (F.col("climate_bills") + 1) / (F.col("other_bills") + 1)
    scored_terms = doc_frequencies.filter(is_candidate).withColumn("ratio", ratio)
    top_terms = top_n_per_key(scored_terms, [], [F.desc("ratio"), "term"], limit)
    return top_terms.select("term", "position", "climate_bills", "other_bills", "ratio")


def compute_bm25_scores(
    bills: DataFrame, keywords: Sequence[str] = CLIMATE_KEYWORDS
) -> DataFrame:
    """Compute the BM25 score of each bill that contains a word starting with a keyword."""
    stems = [keyword for keyword in keywords if keyword.isalpha()]
    tf_columns = {
        f"hits_{index}": count_word_prefix_matches("folded", stem)
        for index, stem in enumerate(stems)
    }
    word_count = (
        F.regexp_count("folded", F.lit("[a-z]+")).cast("bigint").alias("word_count")
    )
    normalized_bills = bills.withColumn("folded", fold_case(bill_text()))
    term_frequencies = materialize(
        normalized_bills.withColumns(tf_columns).select(
            *BILL_KEY, word_count, *tf_columns
        )
    )
    corpus_stats = term_frequencies.agg(
        F.count("*").alias("bills"),
        F.avg("word_count").alias("mean_words"),
        *(F.count_if(F.col(name) > 0).alias(name) for name in tf_columns),
    ).first()

    relative_length = F.try_divide("word_count", F.lit(corpus_stats["mean_words"]))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)

    def score_term(name: str) -> Column:
        idf = math.log(
            1
            + (corpus_stats["bills"] - corpus_stats[name] + 0.5)
            / (corpus_stats[name] + 0.5)
        )
        return idf * (BM25_K1 + 1) * F.col(name) / (F.col(name) + length_norm)

    return term_frequencies.select(
        *BILL_KEY,
        "word_count",
        reduce(operator.add, map(F.col, tf_columns))
        .cast("bigint")
        .alias("keyword_hits"),
        reduce(operator.add, map(score_term, tf_columns)).alias("score"),
    ).filter(F.col("keyword_hits") > 0)


def _count_conditions_by_name(
    df: DataFrame, name_col: str, conditions: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per name with a count for each of its conditions, computed in a single pass."""
    count_structs = [
        F.struct(
            F.lit(name).alias(name_col),
            *(
                F.count_if(condition).alias(column)
                for column, condition in columns.items()
            ),
        )
        for name, columns in conditions.items()
    ]
    return df.agg(F.array(*count_structs).alias("lines")).select(F.inline("lines"))
