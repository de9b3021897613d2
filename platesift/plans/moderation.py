"""Reports for maintaining the word list and tuning the moderation thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platesift.operators import estimates, lexicon_audit, policy_audit
from platesift.operators.moderation import current_reviews
from platesift.operators.spelling import find_spelling_chains
from platesift.plans.defaults import REPORTING_POLICY
from platesift.policy import Policy
from platesift.sources.warehouse import Warehouse


def discard_reasons(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Count each restaurant's reviews by discard reason.

    Returns counts of reviews that are clean, offensive only, outdated only, or both offensive and
    outdated. Reviews with only one violation are also published as processed.
    """
    warehouse = Warehouse(spark, data_dir)
    return policy_audit.count_violations_by_restaurant(
        current_reviews(warehouse.reviews, warehouse.words), policy
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Simulate moderation with thresholds from 5% to 50% and age limits of one to three years.

    Returns, for each combination, the processed and discarded review counts and the number of
    restaurants whose reviews would all be discarded.
    """
    warehouse = Warehouse(spark, data_dir)
    current = current_reviews(warehouse.reviews, warehouse.words)
    return policy_audit.sweep_limits(current, policy, range(5, 51, 5), (1, 2, 3))


def threshold_against_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds from 1% to 50% against each labelled row's latest moderator verdict.

    Returns the confusion matrix counts, precision and recall for each threshold.
    """
    warehouse = Warehouse(spark, data_dir)
    thresholds = range(1, 51)
    return policy_audit.score_thresholds(
        warehouse.reviews, warehouse.words, warehouse.verdicts, thresholds
    )


def moderation_audit_sample(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    size: int = 100,
) -> DataFrame:
    """Draw a deterministic sample, stratified by moderation outcome, for manual audit.

    Returns up to ``size`` masked reviews for each ``stratum`` ('clean', 'offensive', 'outdated' or
    'both'), along with the stratum's total size.
    """
    warehouse = Warehouse(spark, data_dir)
    return policy_audit.sample_for_audit(
        warehouse.reviews, warehouse.words, policy, size
    )


def lexicon_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches in current reviews to find frequent, unused and shadowed word list entries.

    An entry only matches text that earlier entries have not masked. Returns every entry with its
    match count and its distinct review and restaurant counts.
    """
    warehouse = Warehouse(spark, data_dir)
    return lexicon_audit.count_hits_by_entry(warehouse.reviews, warehouse.words)


def masked_word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the word forms that get masked, to find false positives from prefix matching.

    Returns each lower-cased form with its match count, the number of current reviews containing it
    and their mean rating.
    """
    warehouse = Warehouse(spark, data_dir)
    return lexicon_audit.summarise_masked_forms(warehouse.reviews, warehouse.words)


def typed_asterisk_discards(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Find reviews flagged as offensive only because the original text contains asterisks.

    A five-star rating typed as asterisks is counted as one mask. Returns the affected current
    reviews with their rating and swear word ratio.
    """
    warehouse = Warehouse(spark, data_dir)
    return lexicon_audit.find_asterisk_false_positives(
        warehouse.reviews, warehouse.words, policy
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additions to the word list: unmasked words that co-occur with listed words.

    Returns words that occur in at least five reviews that required masking and have a lift of at
    least 3 over the overall masking rate.
    """
    warehouse = Warehouse(spark, data_dir)
    return lexicon_audit.find_candidate_words(warehouse.reviews, warehouse.words)


def evasive_spelling_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmasked, obfuscated spellings to listed words through chains of single-character edits.

    Returns each word reachable from a ``root_word`` through the review vocabulary, with the number
    of ``hops`` between them and the number of reviews containing it.
    """
    warehouse = Warehouse(spark, data_dir)
    return find_spelling_chains(warehouse.reviews, warehouse.words)


def approx_lexicon_impact(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    fraction: float = 1.0,
) -> DataFrame:
    """Estimate the impact of pending word list entries without shuffling or storing any text.

    Returns one row: the review count, the share whose text would change, and the offensive share
    before and after. The shares are exact by default, or estimated from a sample if ``fraction`` is
    less than 1.
    """
    warehouse = Warehouse(spark, data_dir)
    word_lists = warehouse.words, warehouse.waiting_words
    return estimates.estimate_lexicon_impact(
        warehouse.reviews, *word_lists, policy, fraction
    )
