"""Combine language signals using Bayes' rule. The posterior is proportional to:

    P(text | language) * P(declared | language) * P(language | suffix, host)

Only the first factor is trained on labels. The other two are estimated from the input rows by
summing their votes, where a vote is a row's class probabilities given its text alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, alias_columns
from wardbook.llm.language.text_model import UNDETERMINED, TextModel, primary_language
from wardbook.llm.support.columns import let, sanitise_text, with_struct_fields
from wardbook.operators.lookup import lookup
from wardbook.operators.pinning import pin, pin_as_table

# Top-level domains by main language. Priors for unlisted TLDs come from the corpus alone.
SUFFIX_LANGUAGES = {
    "ar": ("ae", "eg", "sa"),
    "de": ("at", "de"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Assumed accuracy of a TLD and of a declared language, before updating on the corpus.
_SUFFIX_WEIGHT = 0.7
_DECLARATION_WEIGHT = 0.9
# A host's parent domains, by number of labels: "uk", "co.uk", "example.co.uk".
_HOST_LEVELS = (1, 2, 3)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    keep: Sequence[ColumnOrName],
    text: ColumnOrName = "text",
    host: ColumnOrName | None = None,
    declared: ColumnOrName | None = None,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return the `keep` columns plus `language`, `confidence`, `text_language` and `letter_bytes`.

    `confidence` is the language's posterior probability, and `text_language` is the prediction from
    the full text alone. A text that matches none of the model's languages is "und". `smoothing` is
    the weight of each prior, as a pseudo-count against the votes of the level below it.

    A null text or one without letters casts no vote and is classified from the other signals. Rows
    without a host are grouped as one host, and a null or empty declaration is ignored. Ties resolve
    to "und", then alphabetically. Duplicate rows each vote. Output columns replace `keep` columns
    of the same name. The texts are read once and never shuffled.
    """
    classes = model.classes
    null_string = F.lit(None).cast("string")
    tag = primary_language(null_string if declared is None else declared)
    signals = docs.select(
        F.struct(*keep).alias("kept"),
        F.btrim(
            F.lower(sanitise_text(null_string if host is None else host)), F.lit(". ")
        ).alias("host"),
        F.when(tag.isin(classes), tag)
        .when(tag.isNotNull(), UNDETERMINED)
        .alias("declared"),
        F.inline(F.array(model.evidence(docs.sparkSession, text))),
    )
    has_letters = (F.col("letter_bytes") > 0).cast("double")
    vote = F.transform(
        _softmax(F.col("log_likelihoods")), lambda prob: prob * has_letters
    )
    signals = pin_as_table(signals.withColumn("vote", vote)).rows

    # Safe to broadcast: there is at most one row per model class.
    declarations = F.broadcast(_declaration_likelihoods(signals, classes, smoothing))
    joined = lookup(signals, _host_priors(signals, classes, smoothing), "host")
    joined = joined.join(declarations, "declared", "left")
    prior = _posterior_mean(
        F.col("host_prior"), F.col("host_votes"), F.col("vote"), smoothing
    )
    scores = F.col("log_likelihoods")
    for factor in (prior, F.coalesce("if_declared", _uniform_prior(classes))):
        scores = F.zip_with(scores, factor, lambda score, prob: score + F.log(prob))

    def build_prediction(posterior: Column) -> Column:
        return F.struct(
            _argmax_class(posterior, classes).alias("language"),
            F.array_max(posterior).alias("confidence"),
            _argmax_class(F.col("log_likelihoods"), classes).alias("text_language"),
            "letter_bytes",
        )

    return with_struct_fields(
        joined, let(_softmax(scores), build_prediction), within="kept"
    )


def _host_priors(signals: DataFrame, classes: list[str], smoothing: float) -> DataFrame:
    """Return each `host` with its `host_votes` and the `host_prior` from its parent domains.

    Priors propagate from the corpus to the TLD, then to the domain, and so on. Each level excludes
    the votes of the level below to avoid double counting.
    """
    hosts = pin_as_table(
        signals.groupBy("host").agg(_sum_votes("vote", classes).alias("host_votes")),
        corpus=_sum_votes("host_votes", classes),
    )
    corpus_votes = F.lit(
        [votes or 0.0 for votes in hosts.metrics["corpus"] or [0.0] * len(classes)]
    )
    domain_cols = {
        f"name_{level}": F.substring_index("host", ".", -level)
        for level in _HOST_LEVELS
    }
    ancestors = hosts.rows.select(
        F.posexplode(F.array(*domain_cols.values())), "host_votes"
    )
    totals = pin(
        ancestors.groupBy("pos", "col").agg(
            _sum_votes("host_votes", classes).alias("votes")
        )
    )

    level_cols = {f"level_{i}": F.lit(i) for i in range(len(domain_cols))}
    joined = host_domains = hosts.rows.withColumns(domain_cols | level_cols)
    for level_col, domain_col in zip(level_cols, domain_cols):
        level_votes = totals.renamed(
            **{level_col: "pos", domain_col: "col", f"votes_of_{domain_col}": "votes"}
        )
        joined = lookup(
            joined, level_votes, [level_col, domain_col], keys_from=host_domains
        )
    votes = [F.col(f"votes_of_{domain_col}") for domain_col in domain_cols]

    prior = _posterior_mean(_uniform_prior(classes), corpus_votes, votes[0], smoothing)
    prior = _bias_prior(
        prior, _suffix_language(F.col("name_1"), classes), _SUFFIX_WEIGHT, classes
    )
    for level_votes, child_votes in zip(votes, [*votes[1:], F.col("host_votes")]):
        prior = _posterior_mean(prior, level_votes, child_votes, smoothing)
    return joined.select("host", "host_votes", prior.alias("host_prior"))


def _declaration_likelihoods(
    signals: DataFrame, classes: list[str], smoothing: float
) -> DataFrame:
    """Estimate the smoothed P(declared | language) for each `declared` class."""
    with_declaration = signals.filter("declared IS NOT NULL")
    counts = with_declaration.groupBy("declared").agg(
        _sum_votes("vote", classes).alias("votes")
    )
    total_votes = counts.agg(_sum_votes("votes", classes)).scalar()
    prior = _bias_prior(
        _uniform_prior(classes), F.col("declared"), _DECLARATION_WEIGHT, classes
    )
    smoothed_votes = F.zip_with(
        "votes", prior, lambda votes, prob: votes + smoothing * prob
    )
    likelihoods = F.zip_with(
        "seen", "everywhere", lambda count, total: count / (total + smoothing)
    )
    smoothed = counts.select(
        "declared", *alias_columns(seen=smoothed_votes, everywhere=total_votes)
    )
    return smoothed.select("declared", likelihoods.alias("if_declared"))


def _suffix_language(suffix: Column, classes: list[str]) -> Column:
    cases = (
        F.when(
            suffix.isin(*suffixes), language if language in classes else UNDETERMINED
        )
        for language, suffixes in SUFFIX_LANGUAGES.items()
    )
    return F.coalesce(*cases)


def _sum_votes(votes_col: str, classes: list[str]) -> Column:
    return F.array(*(F.sum(F.col(votes_col)[i]) for i in range(len(classes))))


def _uniform_prior(classes: list[str]) -> Column:
    return F.lit([1 / len(classes)] * len(classes))


def _bias_prior(
    prior: Column, target: Column, weight: float, classes: list[str]
) -> Column:
    """Move a `weight` fraction of the prior's mass to class `target`; a no-op if that is null."""

    def interpolate(prob: Column, name: Column) -> Column:
        return F.coalesce(
            (1 - weight) * prob + weight * (name == target).cast("double"), prob
        )

    return F.zip_with(prior, F.lit(classes), interpolate)


def _posterior_mean(
    prior: Column, votes: Column, own_votes: Column, smoothing: float
) -> Column:
    """Return the leave-one-out Dirichlet posterior mean, excluding `own_votes` from `votes`."""
    other_votes = F.zip_with(
        votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(other_votes, prior, lambda count, prob: count + smoothing * prob)
    )


def _softmax(scores: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda x_max: F.transform(values, lambda x: F.exp(x - x_max)),
        )

    return _normalise(let(scores, shifted_exp))


def _normalise(weights: Column) -> Column:
    def to_probabilities(values: Column) -> Column:
        def divide_by(total: Column) -> Column:
            return F.transform(values, lambda value: value / total)

        return F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + value, divide_by
        )

    return let(weights, to_probabilities)


def _argmax_class(scores: Column, classes: list[str]) -> Column:
    return F.element_at(
        F.lit(classes), F.array_position(scores, F.array_max(scores)).cast("int")
    )
