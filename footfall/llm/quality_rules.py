"""Filter out low-quality documents with interpretable rules learned from labelled examples.

Statistics and rules are Spark SQL expressions. Applying them takes one scan, with no shuffle and no
Python on the executors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import case_when, named_columns
from footfall.llm.decision_list import learn_rules
from footfall.llm.frames import sample_ids, flatten_struct, temp_column_name, join_texts

MAX_EXAMPLES = 20_000
REPEAT_WINDOW = 5

# Applied before the learned rules to reject very short or highly repetitive documents.
BASE_RULES = ("n_words < 10", "100 * n_repeat_words > 20 * n_words")

# Features available to rules in addition to ``n_words``, derived from ``_text_counts_sql``.
RATIOS = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[str]:
    """Learn an ordered list of SQL predicates that reject bad documents missed by the base rules.

    ``labels`` maps each ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad). Rules are fitted on a
    uniform sample of at most ``max_examples`` labelled documents. Null labels are ignored, and
    conflicting labels count as bad. Returns an empty list unless both classes are present.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(*named_columns(bad="min(quality) = 0")).dropna()
    )
    examples = join_texts(sample_ids(doc_labels, max_examples), docs)
    feature_names = ["n_words", *RATIOS]
    train_docs = apply_quality_rules(examples, []).filter("kept")
    rows = sorted(
        train_docs.select(F.xxhash64("doc_id"), "bad", *feature_names).collect()
    )
    columns = (
        np.array([row[1:] for row in rows], float).reshape(-1, 1 + len(feature_names)).T
    )
    return learn_rules(dict(zip(feature_names, columns[1:])), columns[0] == 1)


def apply_quality_rules(docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Add text statistics, ``rejected_by`` (the first matching rule) and a ``kept`` flag.

    ``base_failed`` is true if any of the ``BASE_RULES`` matches. Words are split on ASCII
    whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by any 5-gram that occurs more than once in the text.

    Rows are evaluated independently, regardless of id. A null text has no words and is rejected.
    """
    struct_col = temp_column_name()
    rejected_by_sql = case_when((rule, rule) for rule in (*BASE_RULES, *rules))
    # The generator blocks predicate pushdown, so the counts are computed once per row.
    evaluated = (
        docs.select(
            F.struct("*").alias(struct_col),
            F.inline(F.expr(_text_counts_sql("coalesce(text, '')"))),
        )
        .select("*", *named_columns(**RATIOS))
        .select(
            "*",
            *named_columns(
                base_failed=" OR ".join(BASE_RULES), rejected_by=rejected_by_sql
            ),
        )
        .select("*", *named_columns(kept="rejected_by IS NULL"))
    )
    return flatten_struct(
        evaluated.select(
            f"{struct_col}.*", F.struct(*evaluated.columns[1:]).alias(struct_col)
        ),
        struct_col,
    )


def drop_rejected(docs: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with only their original columns."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return apply_quality_rules(wrapped, rules).filter("kept").select("row.*")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating the value only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _text_counts_sql(text_sql: str) -> str:
    """Build SQL for a single-element array containing a struct of the text's counts."""

    def count_chars_sql(char_class: str) -> str:
        return f"octet_length({text_sql}) - octet_length(regexp_replace({text_sql}, '[{char_class}]+', ''))"

    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": count_chars_sql("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) > {REPEAT_WINDOW}, {_repeat_words_sql()}, 0)",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_exclamations": count_chars_sql("!?"),
        "n_capitals": count_chars_sql("A-Z"),
        "n_digits": count_chars_sql("0-9"),
    }
    fields = ", ".join(f"bigint({count}) AS {name}" for name, count in counts.items())
    lines = rf"filter(split({text_sql}, '\n'), line -> line RLIKE r'\S')"
    words = (
        rf"array_remove(split(regexp_replace({text_sql}, r'[\t-\r]', ' '), ' '), '')"
    )
    return f"array({_let('words', words, _let('lines', lines, f'struct({fields})'))})"


def _repeat_words_sql() -> str:
    """Build SQL to count the ``words`` in repeated n-grams, sorting only if duplicates exist."""
    starts = f"sequence(1, size(words) - {REPEAT_WINDOW - 1})"
    ngrams = f"transform({starts}, start -> concat_ws(' ', slice(words, start, {REPEAT_WINDOW})))"
    is_duplicate = "w.windows = get(ordered, i - 1).windows OR w.windows = get(ordered, i + 1).windows"
    duplicate_starts = _let(
        "ordered",
        f"CAST(sort_array(arrays_zip(windows, {starts}))"
        " AS array<struct<windows string, start int>>)",
        f"sort_array(filter(ordered, (w, i) -> {is_duplicate}).start)",
    )
    # N-grams can overlap, so count only the words not covered by the previous one.
    new_word_counts = f"transform(twins, (start, i) -> least(start - get(twins, i - 1), {REPEAT_WINDOW}))"
    total = _let(
        "twins",
        duplicate_starts,
        f"aggregate({new_word_counts}, 0, (total, more) -> total + more)",
    )
    return _let(
        "windows",
        ngrams,
        f"if(size(array_distinct(windows)) < size(windows), {total}, 0)",
    )
