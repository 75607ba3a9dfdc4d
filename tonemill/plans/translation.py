"""Jobs that translate a foreign lexicon into the review language using line-aligned translations."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import text
from tonemill.inputs import Inputs, Source
from tonemill.operators import lexicon
from tonemill.operators.relational import aggregate, project
from tonemill.session import run_concurrently
from tonemill.sources import resources
from tonemill.storage import checkpoint, resolve_output_folder, write_table


def align_translation_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Pair lexicon and translation lines by line number, flagging those that translation would drop."""
    pairs = Inputs(spark, source).translation_pairs()
    return pairs.selectExpr("line_no", "source_word", "translated_text", "status")


def translate_lexicon(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign each source word's score to the stem of its translation.

    Writes ``lexicon`` (tab-separated term, score and class counts, highest score first) and
    ``quarantine``, a table of the malformed source lines.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    pairs = checkpoint(inputs.translation_pairs())
    translated = lexicon.apply_translations(pairs, inputs.language)
    malformed = project(
        pairs.filter("status = 'bad_source'"), "line_no", "source_line", reason="status"
    )
    run_concurrently(
        spark,
        lambda: resources.write_lexicon(
            translated.drop("line_no"), f"{folder}/lexicon"
        ),
        lambda: write_table(malformed, f"{folder}/quarantine"),
    )
    return translated


def reload_translated_lexicon(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Translate the lexicon, reload it as training would, and report term collisions.

    The file is sorted by descending score and deduplication keeps the last line, so a term gets its lowest score.
    """
    folder = resolve_output_folder(spark, output)
    translate_lexicon(spark, source, folder)
    return aggregate(
        resources.read_counted_lexicon(spark, f"{folder}/lexicon"),
        ["term"],
        score="min(score)",
        max_score="max(score)",
        line_count="count(*)",
        sign_conflict="min(score) < 0 AND max(score) >= 0",
        matchable=text.is_full_match("term", text.TOKEN_PATTERN),
    )
