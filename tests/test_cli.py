"""CLI tests using plain-text files in a non-default language. All texts are synthetic."""

import pytest

from tests.support import read_output_lines
from tonemill import catalog, cli


def run(spark, *args: object) -> None:
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in catalog.discover_jobs())], ids=" ".join
)
def test_help_prints_usage_for_every_job(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: tonemill" in capsys.readouterr().out


def test_missing_and_unknown_table_errors_include_table_name(spark):
    with pytest.raises(ValueError, match="reads reviews"):
        run(spark, "tokenize_reviews")
    with pytest.raises(ValueError, match="no input table named revues"):
        run(spark, "tokenize_reviews", "--file=revues=x.parquet")


def test_jobs_chain_through_plain_files(spark, tmp_path):
    rated_messages = [(5, "The food was delightful :)"), (1, "Disgusting service")] * 40
    reviews_xml = "".join(
        f"<review><user_id>1</user_id><rating>{rating}</rating><message>{text}</message></review>"
        for rating, text in rated_messages
    )
    files = {
        "business_dump": f"<dump><business><id>7</id><reviews>{reviews_xml}</reviews></business></dump>",
        "stop_words": "the\nwas\n",
        "stem_rule_lines": "tful ==> t 9\nting ==> t 9\nted ==> t 9\n",
        "source_lexicon_lines": "bon\t2\t9\t1\nbof\t0\t1\t1\nnul\t-2\t1\t9\n",
        "translation_lines": "Delighted\n\ndisgusted\n",
        "comment_feed": "delighted by the food\ndisgusted\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    (tmp_path / "emoticons").write_text(":)\t1\n")
    common_args = [
        "--vowels=aeiou",
        "--alphabet=a-z",
        *(f"--file={name}={tmp_path / name}" for name in files),
    ]

    def run_job(job: str, output: str, *options: str) -> None:
        run(spark, job, *common_args, *options, "--output", tmp_path / output)

    splits_arg = f"--file=rated_texts={tmp_path}/split/sets"
    run_job("ingest_review_dump", "flat")
    run_job(
        "build_training_splits",
        "split",
        f"--file=review_lines={tmp_path}/flat/reviews",
        "--seed=3",
    )
    run_job("induce_polarity_lexicon", "induced", splits_arg)
    run_job("translate_lexicon", "translated")
    run_job(
        "train_and_evaluate_classifier",
        "trained",
        splits_arg,
        f"--lexicon=corpus={tmp_path}/induced/lexicon",
        f"--lexicon=translated={tmp_path}/translated/lexicon",
        f"--lexicon=emoticon={tmp_path}/emoticons",
        "--solver=descent",
        "--max-iterations=3",
    )
    run_job("classify_comments", "verdicts", f"--model={tmp_path}/trained/model")

    assert read_output_lines(tmp_path / "translated" / "lexicon") == [
        "delight\t2.0\t9\t1",
        "disgust\t-2.0\t1\t9",
    ]
    predictions = sorted(spark.read.parquet(f"{tmp_path}/verdicts/result").collect())
    assert [row.prediction for row in predictions] == [1, 0]
