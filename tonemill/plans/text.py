"""Text preprocessing (cleaning, tokenization, stemming and n-grams) and stemmer reports."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import text
from tonemill.inputs import Inputs, Source
from tonemill.operators.language import Language
from tonemill.operators.relational import aggregate, project


def clean_messages(
    spark: SparkSession, source: Source, *, line_joiner: str = ""
) -> DataFrame:
    """Flatten each review message to one line without control characters."""
    cleaned = project(
        Inputs(spark, source).table("reviews"),
        "review_id",
        raw_length="nvl(length(message), 0)",
        message=text.clean_message("message", line_joiner),
    )
    return project(
        cleaned, "review_id", "message", removed_count="raw_length - length(message)"
    )


def tokenize_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Split every review into lower-case word tokens."""
    tokenized = project(
        Inputs(spark, source).reviews(), "review_id", words=text.tokens("message")
    )
    return project(
        tokenized,
        "review_id",
        tokens="array_join(words, ' ')",
        token_count="size(words)",
    )


def remove_stop_words(spark: SparkSession, source: Source) -> DataFrame:
    """Remove stop words from every review's tokens, preserving order and duplicates."""
    inputs = Inputs(spark, source)
    return project(
        Language.without_stemming(inputs.stop_words).content_words(inputs.reviews()),
        "review_id",
        tokens="array_join(words, ' ')",
        kept_count="size(words)",
        removed_count="token_count - size(words)",
    )


def load_stem_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Load the suffix rule file as a table of effective stemming rules."""
    return Inputs(spark, source).stem_rules


def stem_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Convert every review to a sequence of stems."""
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.reviews())
    return project(
        analysed, "review_id", stems="array_join(stems, ' ')", stem_count="size(stems)"
    )


def review_ngram_terms(spark: SparkSession, source: Source) -> DataFrame:
    """List each review's terms: stem unigrams followed by stem bigrams."""
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.reviews())
    terms = analysed.selectExpr(
        "review_id", f"posexplode({text.terms('stems')}) AS (term_pos, term)"
    )
    return project(terms, "*", gram_size=text.gram_size("term"))


def build_stem_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct review word with its stem, suffix rule and the number of words sharing the stem."""
    # Window partitions are bounded by the rule count: a stem maps from itself and at most one word per rule.
    return project(
        _stemmed_word_counts(Inputs(spark, source)),
        "word",
        "stem",
        "suffix",
        "occurrences",
        family_size="count(*) OVER (PARTITION BY stem)",
    )


def stem_rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each suffix rule is applied to the reviews, including unused rules."""
    inputs = Inputs(spark, source)
    usage = aggregate(
        _stemmed_word_counts(inputs),
        ["suffix"],
        occurrences="sum(occurrences)",
        word_count="count(*)",
        top_word="min(struct(-occurrences, word)).word",
    )
    return project(
        inputs.stem_rules.join(usage, "suffix", "left"),
        "suffix",
        "replacement",
        occurrences="nvl(occurrences, 0)",
        word_count="nvl(word_count, 0)",
        top_word="top_word",
    )


def _stemmed_word_counts(inputs: Inputs) -> DataFrame:
    words = project(inputs.reviews(), word=f"explode({text.tokens('message')})")
    counts = aggregate(words, ["word"], occurrences="count(*)")
    return inputs.language.stem_words(
        inputs.language.drop_stop_words(counts), with_suffix=True
    )
