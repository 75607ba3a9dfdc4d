"""Input locations and loaders for the tables and resources that jobs use."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonemill.functions import polarity
from tonemill.functions.sql import literal, literals
from tonemill.operators.features import Statistic
from tonemill.operators.language import VOWELS, Language
from tonemill.operators.lexicon import align_translations, min_score_per_term
from tonemill.operators.model import Model
from tonemill.operators.relational import (
    coalesce_if_tiny,
    lookup_join,
    project,
    repartition_if_small,
)
from tonemill.operators.splits import add_polarity_labels
from tonemill.sources import dump, resources, review_files, tables
from tonemill.sources.dump_file import read_dump_file
from tonemill.sources.lines import read_lines
from tonemill.storage import HadoopPath, checkpoint


@dataclass(frozen=True)
class Locations:
    """Input configuration for a job. A plain folder path is shorthand for ``Locations(folder)``.

    Attributes:
        folder: folder containing each input table as ``NAME.parquet``.
        files: path overrides, keyed by table name. A path that is neither named ``*.parquet`` nor a
            folder of such files is read in the table's raw format: XML, ``~``-delimited or plain text.
        lexicons: overrides for lexicons in ``lexicon_lines``, keyed by lexicon name. Each is an unquoted TSV
            file or a Parquet table of ``term`` and ``score``. For Parquet, each term's minimum score is used.
        model: path to a saved bundle whose weights, vocabulary, lexicons and language override the input tables.
        vowels: the language's vowels, used for stemming.
        alphabet: the letters allowed in stem rules, as a regex character class.
    """

    folder: str | None = None
    files: Mapping[str, str] = field(default_factory=dict)
    lexicons: Mapping[str, str] = field(default_factory=dict)
    model: str | None = None
    vowels: str = VOWELS
    alphabet: str = resources.ALPHABET

    def __post_init__(self) -> None:
        if unknown_tables := set(self.files) - set(tables.SCHEMAS):
            raise ValueError(
                f"There is no input table named {', '.join(sorted(unknown_tables))}."
            )

    def path_of(self, table: str) -> str:
        """Return the table's input path."""
        if table in self.files:
            return self.files[table].rstrip("/")
        return self.in_folder(f"{table}.parquet")

    def in_folder(self, name: str) -> str:
        """Return the path of ``name`` within the input folder."""
        if self.folder is None:
            raise ValueError(
                f"This job reads {name}; give its path or an input folder."
            )
        return f"{self.folder.rstrip('/')}/{name}"


Source = str | Locations


class Inputs:
    """Loader for a job's input tables and resources. Resources are loaded lazily, at most once."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.locations = (
            source if isinstance(source, Locations) else Locations(str(source))
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table from Parquet or its raw format."""
        path = self.locations.path_of(name)
        if self._is_parquet(path):
            return tables.read_table(self.spark, name, path)
        return _read_raw(self.spark, name, path)

    def texts(self, name: str, *columns: str) -> DataFrame:
        """Read a table or selected columns, repartitioning small inputs so text processing uses all cores."""
        df = repartition_if_small(self.table(name), tables.column_names(name)[0])
        return df.selectExpr(*columns) if columns else df

    def reviews(self, *columns: str) -> DataFrame:
        """Return ``review_id``, ``message`` and the given columns for every review."""
        return self.texts("reviews", "review_id", "message", *columns)

    def polar_reviews(self, *columns: str) -> DataFrame:
        """Return ``reviews`` filtered to positive and negative ratings, with a ``label`` column."""
        return add_polarity_labels(self.reviews("rating", *columns)).drop("rating")

    def categorised_reviews(self) -> DataFrame:
        """Inner join ``polar_reviews`` to the non-empty ``category`` of each business's latest listing."""
        listings_df = dump.latest_listings(self.texts("business_dump"))
        categories_df = checkpoint(
            listings_df.filter("category <> ''").select("business_id", "category")
        )
        reviews_df = lookup_join(
            self.polar_reviews("business_id"), categories_df, ["business_id"], "inner"
        )
        return reviews_df.drop("business_id")

    def rated_texts(self, *datasets: str) -> DataFrame:
        """Return ``example_id``, ``dataset``, ``message`` and ``label`` for the given datasets (default: all)."""
        label_expr = f"{polarity.label()} AS label"
        texts_df = self.texts(
            "rated_texts", "example_id", "dataset", "message", label_expr
        )
        return (
            texts_df.filter(f"dataset IN ({literals(datasets)})")
            if datasets
            else texts_df
        )

    def deliveries(self, *columns: str) -> DataFrame:
        """Return ``comment_id``, ``delivery_no``, ``message`` and the given columns for every comment delivery."""
        deliveries_df = assign_delivery_numbers(self.table("comment_feed"))
        return deliveries_df.selectExpr(
            "comment_id", "delivery_no", "message", *columns
        )

    def scored_comments(self, *columns: str) -> DataFrame:
        """Score every comment, keeping the given columns and deduplicating redeliveries."""
        return deduplicate_deliveries(self.model.score(self.deliveries(*columns)))

    def scored_test_set(self, **extra_stats: Statistic) -> DataFrame:
        """Return test texts that have at least one stem, with ``label``, ``margin`` and ``prediction``."""
        return self.model.score(
            self.rated_texts("test").drop("dataset"), **extra_stats
        ).filter("stem_count > 0")

    def translation_pairs(self) -> DataFrame:
        """Pair each source-language lexicon line with its translation."""
        return align_translations(
            self.table("source_lexicon_lines"), self.table("translation_lines")
        )

    @cached_property
    def stem_rules(self) -> DataFrame:
        """The effective suffix rules for stemming."""
        lines_df = coalesce_if_tiny(self.table("stem_rule_lines"))
        return resources.parse_stem_rules(lines_df, self.locations.alphabet)

    @cached_property
    def stop_words(self) -> DataFrame:
        """The stop words, without normalization."""
        return (
            self._bundle.language.stop_words
            if self._bundle
            else coalesce_if_tiny(self.table("stop_words"))
        )

    @cached_property
    def language(self) -> Language:
        """The language resources: stop words and stem rules."""
        if self._bundle:
            return self._bundle.language
        return Language(self.stop_words, self.stem_rules, self.locations.vowels)

    @cached_property
    def lexicon_lines(self) -> DataFrame:
        """All lexicon lines with their parsed ``term`` and ``score``. Invalid lines have a null score."""
        overrides = self.locations.lexicons
        lexicon_dfs = [
            self._lexicon_file(name, path) for name, path in overrides.items()
        ]
        if not overrides or self.has("lexicon_lines"):
            lines_df = self.table("lexicon_lines").filter(
                f"lexicon NOT IN ({literals(overrides)})" if overrides else "true"
            )
            lexicon_dfs.append(resources.parse_lexicon_lines(lines_df))
        return coalesce_if_tiny(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), lexicon_dfs
            )
        )

    @cached_property
    def lexicons(self) -> DataFrame:
        """The effective ``score`` for each ``lexicon`` and ``term``."""
        if self._bundle:
            return self._bundle.lexicons
        return resources.latest_valid_scores(self.lexicon_lines).drop("line_count")

    @property
    def vocabulary(self) -> DataFrame:
        """The scoring model's vocabulary."""
        if self._bundle and self._bundle.vocabulary is None:
            raise ValueError(
                "This job needs a vocabulary, but the model hashes its terms."
            )
        return (
            self._bundle.vocabulary if self._bundle else self.table("saved_vocabulary")
        )

    @property
    def weights(self) -> DataFrame:
        """The scoring model's weights."""
        return self._bundle.weights if self._bundle else self.table("saved_weights")

    @cached_property
    def model(self) -> Model:
        """The scoring model: the configured bundle if any, otherwise the production model from the input tables."""
        return self._bundle or Model(
            self.language, self.lexicons, self.vocabulary, self.weights
        )

    @cached_property
    def _bundle(self) -> Model | None:
        return (
            Model.load(self.spark, self.locations.model)
            if self.locations.model
            else None
        )

    def has(self, table: str) -> bool:
        """Check whether the input table exists."""
        has_path = self.locations.folder is not None or table in self.locations.files
        return (
            has_path and HadoopPath(self.spark, self.locations.path_of(table)).exists()
        )

    def _is_parquet(self, path: str) -> bool:
        return path.endswith(".parquet") or bool(
            HadoopPath(self.spark, path).glob("*.parquet")
        )

    def _lexicon_file(self, name: str, path: str) -> DataFrame:
        if self._is_parquet(path):
            scores_df = min_score_per_term(
                self.spark.read.schema("term STRING, score DOUBLE").parquet(path)
            )
            return project(
                scores_df, "*", line_no="0L", lexicon=literal(name), line_text="term"
            )
        lines_df = read_lines(self.spark, path)
        return resources.parse_lexicon_lines(
            project(lines_df, "file_pos AS line_no", "line_text", lexicon=literal(name))
        )


def assign_delivery_numbers(comments_df: DataFrame) -> DataFrame:
    """Add a unique ``delivery_no`` to comments read directly from files, repartitioning small inputs across all cores."""
    return repartition_if_small(
        project(comments_df, "*", delivery_no="monotonically_increasing_id()"),
        "delivery_no",
    )


def deduplicate_deliveries(results_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate per-delivery results on ``comment_id`` and any extra keys.

    All deliveries of a comment are identical, so each can be processed where it is read. Only the
    narrow result rows are then shuffled for deduplication.
    """
    return results_df.drop("delivery_no").dropDuplicates(["comment_id", *extra_keys])


def _read_raw(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table from its raw interchange format."""
    if table == "business_dump":
        return read_dump_file(spark, path)
    if table == "rated_texts":
        texts_df = review_files.read_rated_texts(spark, path)
        dataset_expr = "IF(dataset = 'validation', 'test', dataset) AS dataset"
        id_expr = "monotonically_increasing_id() AS example_id"
        return texts_df.selectExpr(id_expr, dataset_expr, "rating", "message")
    if table == "comment_feed":
        comments_df = read_lines(spark, path).toDF("comment_id", "message")
        return comments_df.to(StructType.fromDDL(tables.SCHEMAS[table]))
    if table == "stop_words":
        return spark.read.schema(tables.SCHEMAS[table]).text(path)
    if table in (
        "review_lines",
        "source_lexicon_lines",
        "translation_lines",
        "stem_rule_lines",
    ):
        return read_lines(spark, path).toDF(*tables.column_names(table))
    raise ValueError(f"{table} has no raw format; give it as Parquet.")
