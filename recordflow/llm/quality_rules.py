"""Quality rules combined by weak supervision, using built-in Spark functions.

Each rule votes good, votes bad or abstains. No labels are needed: expectation-maximisation
estimates each rule's accuracy from rule agreement across the corpus (Dawid and Skene, 1979).
Documents are classified by their posterior probability of being good, so a single unreliable rule
cannot reject a document, as it could if all rules had to pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tasks import pack_row, unpack_row
from recordflow.workspace import materialize

GOOD, BAD, ABSTAIN = "+", "-", "."

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WIDTH = 5
_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Rule:
    """SQL predicates on a document's metrics. The rule abstains when neither is true."""

    name: str
    good: str
    bad: str


# The constant terms prevent a single phone number or key from flagging a very short text as bad.
RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("marks", "n_marks < 0.05 * n_words", "n_marks > 0.25 * n_words + 2"),
    Rule("mark_runs", "n_mark_runs < 0.02 * n_words", "n_mark_runs > 0.15 * n_words"),
    Rule(
        "letters", "n_letterless < 0.1 * n_words", "n_letterless > 0.25 * n_words + 4"
    ),
    Rule(
        "capitals",
        "n_capitals < 0.1 * word_chars",
        "n_capitals > 0.3 * word_chars + 10",
    ),
    Rule(
        "repeats", "n_repeat_words < 0.05 * n_words", "n_repeat_words > 0.2 * n_words"
    ),
    Rule(
        "vocabulary",
        "n_distinct > 4 * sqrt(n_words)",
        "n_distinct < 2 * sqrt(n_words) - 1",
    ),
    Rule(
        "lines",
        "n_lines >= 3 AND n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "endings",
        "n_finished_lines > 0.8 * n_lines",
        "n_finished_lines < 0.2 * n_lines",
    ),
)

# Priors: most documents are good, and a rule rarely flags a good document but detects half of the
# bad ones. The prior weight is a small pseudo-count plus a fixed fraction of the corpus size, which
# prevents a clean corpus from being split into two classes anyway.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS, _PRIOR_SHARE = 10, 0.01


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[str, float]]:
        """Return the log-likelihood ratio (good versus bad) of each vote, per rule."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                BAD: math.log((1 - good) / bad),
                ABSTAIN: 0.0,
            }
            for good, bad in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for pos, weights in enumerate(self.evidence(), 1):
            vote = F.substring(votes, pos, 1)
            log_odds += (
                F.when(vote == GOOD, weights[GOOD])
                .when(vote == BAD, weights[BAD])
                .otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))


def evaluate_quality(
    docs: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the columns in ``keep`` (all by default), adding or replacing these quality columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``;
    - ``base_failed``: fewer than 10 words, or more than 20% of words in repeated 5-grams;
    - ``votes``: one of ``+``, ``-`` or ``.`` per rule; ``p_good``: the posterior probability;
    - ``kept``: not ``base_failed``, and ``p_good`` is at least ``threshold``.

    Metrics are computed once, on the full text. A null or empty text has no words and is not
    kept. Duplicate rows get identical results and each counts towards the accuracy estimates.
    Empty input produces empty output.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    votes = F.concat(
        *(
            F.when(F.expr(r.bad), BAD).when(F.expr(r.good), GOOD).otherwise(ABSTAIN)
            for r in rules
        )
    )
    texts = docs.select(
        pack_row(docs, keep), F.coalesce(text_col, F.lit("")).alias("text")
    )
    votes_df = materialize(
        _compute_text_metrics(texts).select("row", *count_cols, votes.alias("votes")),
        "votes",
    )
    p_good = fit_label_model(votes_df, len(rules)).posterior(F.col("votes"))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return unpack_row(
        votes_df,
        **{name: F.col(name) for name in count_cols},
        base_failed=base_failed,
        kept=~base_failed & (p_good >= threshold),
        p_good=p_good,
        votes=F.col("votes"),
    )


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema."""
    packed_df = docs.select(pack_row(docs, None))
    return (
        evaluate_quality(packed_df, f"row.`{text_col}`").where("kept").select("row.*")
    )


def fit_label_model(
    votes_df: DataFrame, n_rules: int, iterations: int = 50
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column by expectation-maximisation.

    The row count per vote pattern is a sufficient statistic. There are at most ``3 ** n_rules``
    patterns regardless of corpus size, and in practice only hundreds.
    """
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    prior_weight = _PRIOR_DOCUMENTS + _PRIOR_SHARE * sum(n for _, n in pattern_counts)

    def estimate_rate(hits: float, misses: float, prior: float) -> float:
        return (hits + prior_weight * prior) / (hits + misses + prior_weight)

    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(iterations):
        good_counts, bad_counts = _expected_votes(model, pattern_counts)
        on_good = [
            estimate_rate(counts[GOOD], counts[BAD], _PRIOR_ON_GOOD)
            for counts in good_counts
        ]
        on_bad = [
            estimate_rate(counts[BAD], counts[GOOD], _PRIOR_ON_BAD)
            for counts in bad_counts
        ]
        # Clamp to chance level: a rule may be uninformative, but its votes are never inverted.
        on_bad = [
            max(bad_accuracy, 1 - good_accuracy)
            for bad_accuracy, good_accuracy in zip(on_bad, on_good)
        ]
        good_share = estimate_rate(
            sum(good_counts[0].values()), sum(bad_counts[0].values()), _PRIOR_GOOD_SHARE
        )
        model = LabelModel(good_share, tuple(on_good), tuple(on_bad))
    return model


def _expected_votes(
    model: LabelModel, pattern_counts: Sequence[tuple[str, int]]
) -> list[list[dict]]:
    """Compute each rule's expected vote counts on good and bad documents (the E-step)."""
    evidence = model.evidence()
    good_counts, bad_counts = (
        [dict.fromkeys(weights, 0.0) for weights in evidence] for _ in range(2)
    )
    for votes, n in pattern_counts:
        log_odds = model.prior_log_odds() + sum(
            weights[v] for weights, v in zip(evidence, votes)
        )
        p_good = (1 + math.tanh(log_odds / 2)) / 2
        for rule_index, vote in enumerate(votes):
            good_counts[rule_index][vote] += n * p_good
            bad_counts[rule_index][vote] += n * (1 - p_good)
    return [good_counts, bad_counts]


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Compute the metrics available to rules. Marks are special characters that are rare in prose."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    tokenized_df = texts.select(
        "row",
        "text",
        F.array_remove(F.split("text", f"[{_SPACE}]"), "").alias("words"),
        lines.alias("lines"),
        F.regexp_extract_all("text", F.lit(r"[!#$%&*+<=>?@\\^_`{|}~]+"), 0).alias(
            "marks"
        ),
    ).withColumn("windows", _window_hashes(F.col("words")))
    punctuated_lines = F.filter(
        "lines", lambda line: F.right(line, F.lit(4)).rlike(r"[.!?\"”。]\s*$")
    )
    letterless_pattern = rf"[{_SPACE}][^\p{{L}}{_SPACE}]++(?![^{_SPACE}])"
    metrics = {
        "n_words": F.size("words"),
        "n_distinct": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(
            F.regexp_replace(F.array_join("marks", ""), "[^#*$%&|<>]+", "")
        ),
        "n_marks": F.size("marks"),
        "n_mark_runs": F.size(F.filter("marks", lambda marks: F.length(marks) > 1)),
        "n_letterless": F.regexp_count(
            F.concat(F.lit(" "), "text"), F.lit(letterless_pattern)
        ),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_finished_lines": F.size(punctuated_lines),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
    }
    return tokenized_df.select(
        "row", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each word 5-gram."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WIDTH),
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WIDTH))
        ),
    )
    return F.when(F.size(words) >= _REPEAT_WIDTH, hashes).otherwise(F.array())


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting keeps this O(n log n)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        duplicates = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["hash"] == F.get(sorted_ngrams, i - 1)["hash"])
            | (ngram["hash"] == F.get(sorted_ngrams, i + 1)["hash"]),
        )
        return F.sort_array(duplicates["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(_REPEAT_WIDTH), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        hashes, lambda key, i: F.struct(key.alias("hash"), i.alias("start"))
    )
    # A single-element array binds each intermediate result to a variable, so it is evaluated once.
    n_covered = F.transform(
        F.transform(F.array(F.sort_array(ngrams)), find_duplicate_starts),
        count_covered_words,
    )[0]
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
    ).otherwise(0)
