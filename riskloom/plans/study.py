"""End-to-end credit risk pipeline, from raw file ingestion to a saved model with SHAP explanations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import create_literal_df
from riskloom.models import shap
from riskloom.models.experiments import Dataset, score_train_and_test, score_rows
from riskloom.models.learners import random_forest
from riskloom.models.selection import select_beating_noise
from riskloom.models.training import FOLD, TrainingSet
from riskloom.models.trees import TreeEnsemble
from riskloom.models.tuning import grid_search
from riskloom.operators import metrics, profile
from riskloom.operators.encoding import TargetEncoder
from riskloom.operators.features import FINANCIAL_FEATURES, FinancialFeatures
from riskloom.operators.ordering import with_row_number
from riskloom.operators.outliers import zscore_fences
from riskloom.operators.resampling import oversample
from riskloom.operators.reshape import stack_tables
from riskloom.operators.splitting import (
    DEFAULT_FOLDS,
    get_train_and_test,
    with_folds,
    with_split,
)
from riskloom.plans.datasets import Loans
from riskloom.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    ROW_ID,
    SOURCE_COLUMNS,
)
from riskloom.sources.code_book import CodeBook
from riskloom.sources.deliveries import get_latest_lines
from riskloom.sources.lines import (
    get_accepted_lines,
    number_lines,
    parse_lines,
    read_lines,
    get_rejected_lines,
)
from riskloom.sources.tables import (
    filter_complete_rows,
    read_code_book,
    read_table,
    with_label,
)
from riskloom.sources.workspace import Workspace

CANDIDATE_FEATURES = (*ATTRIBUTES, *FINANCIAL_FEATURES)
FOREST = random_forest(trees=50)
PARAM_GRID = {"maxDepth": [4, 6]}
# Purpose is target encoded. To avoid leakage, each validation fold uses default rates fitted on the other folds.
OUT_OF_FOLD_PURPOSE_COLUMNS = {
    fold: f"purpose_without_fold_{fold}" for fold in range(DEFAULT_FOLDS)
}


def full_credit_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load, profile, clean, split, derive, encode, rebalance, select, tune, evaluate and explain.

    Reads the text files under ``files`` if given, otherwise the latest delivery of each file in
    ``application_lines``. Each stage writes to its own directory and reads only upstream outputs. The
    ``model`` saved by the ``tune`` stage scores raw, undecoded rows. A rerun with the same ``output_dir``
    skips completed stages. Fails if no feature is more important than random noise. The result is
    independent of input partitioning. Returns summary metrics (``stage``, ``figure``, ``value``).
    """
    workspace = Workspace.for_job(spark, "full_credit_study", output_dir)
    book = read_code_book(spark, data_dir)

    loaded = workspace.once("load", partial(_load, data_dir, files))
    workspace.once("profile", partial(_profile, book, loaded))
    cleaned = workspace.once("clean", partial(_clean, book, loaded))
    split = workspace.once("split", partial(_split, cleaned))
    derived = workspace.once("derive", partial(_derive, split))
    encoded = workspace.once("encode", partial(_encode, book, derived))
    rebalanced = workspace.once("rebalance", partial(_rebalance, encoded))
    selected = workspace.once("select", partial(_select, rebalanced))
    tuned = workspace.once(
        "tune", partial(_tune, derived, encoded, rebalanced, selected)
    )
    evaluated = workspace.once("evaluate", partial(_evaluate, split, tuned))
    explained = workspace.once("explain", partial(_explain, encoded, tuned))

    test_metrics = evaluated.read("metrics").filter("dataset = 'test'")
    stage_summaries = {
        "load": _count_rows(loaded, "applications", "quarantine"),
        "clean": _count_rows(cleaned, "applications", "outliers"),
        "split": _count_rows(split, "train", "test"),
        "rebalance": _count_rows(rebalanced, "train"),
        "select": selected.read("features")
        .filter("selected")
        .select("feature", "importance"),
        "tune": tuned.read("fold_scores").select("settings", "mean_score").distinct(),
        "evaluate": test_metrics.unpivot([], list(metrics.METRICS), "metric", "value"),
        "explain": explained.read("contributions").select(
            "attribute", "mean_abs_contribution"
        ),
    }
    return stack_tables(
        {stage: df.toDF("figure", "value") for stage, df in stage_summaries.items()},
        "stage",
    )


def _count_rows(stage: Workspace, *tables: str) -> DataFrame:
    return stack_tables(
        {
            f"{name}_rows": stage.read(name).selectExpr("double(count(1)) AS rows")
            for name in tables
        }
    )


def _read_dataset(stage: Workspace) -> Dataset:
    return Dataset(stage.read("train"), stage.read("test"))


def _load(data_dir: str, files: str | None, out: Workspace) -> None:
    spark = out.spark
    if files:
        parsed_df = number_lines(parse_lines(read_lines(spark, files)))
    else:
        lines = get_latest_lines(read_table(spark, data_dir, "application_lines"))
        parsed_df = with_row_number(parse_lines(lines), ["file_id", "line_no"], ROW_ID)
    accepted_df = get_accepted_lines(parsed_df).select(ROW_ID, *SOURCE_COLUMNS)
    out.write_all(
        applications=with_label(accepted_df), quarantine=get_rejected_lines(parsed_df)
    )


def _profile(book: CodeBook, loaded: Workspace, out: Workspace) -> None:
    loans = book.transform(loaded.read("applications"))
    out.write_all(
        columns=profile.profile_table(loans),
        numerics=profile.describe(loans, NUMERIC_COLUMNS),
        default_rates=profile.default_rates(loans, CATEGORICAL_COLUMNS),
    )


def _clean(book: CodeBook, loaded: Workspace, out: Workspace) -> None:
    """Drop incomplete rows, duplicates (which could leak across the train/test split) and outliers."""
    loans = filter_complete_rows(loaded.read("applications"), book)
    duplicates = out.write("copies", profile.find_duplicate_rows(loans, SOURCE_COLUMNS))
    deduplicated_df = loans.join(duplicates, ROW_ID, "left_anti")
    fences = zscore_fences(deduplicated_df, CONTINUOUS_COLUMNS)
    out.write_all(
        applications=fences.cleaned(deduplicated_df),
        outliers=fences.outliers(deduplicated_df),
    )


def _split(cleaned: Workspace, out: Workspace) -> None:
    train_df, test_df = get_train_and_test(with_split(cleaned.read("applications")))
    out.write_all(train=train_df, test=test_df)


def _derive(split: Workspace, out: Workspace) -> None:
    dataset = _read_dataset(split).then(FinancialFeatures(fill=0))
    out.write_all(train=dataset.train, test=dataset.test)
    out.save_model("model", *dataset.stages)


def _encode(book: CodeBook, derived: Workspace, out: Workspace) -> None:
    input_dataset = _read_dataset(derived)
    train_df = with_folds(input_dataset.train, shuffle=True)
    encoders = [
        TargetEncoder("purpose", output=name).fit(train_df.filter(f"{FOLD} != {fold}"))
        for fold, name in OUT_OF_FOLD_PURPOSE_COLUMNS.items()
    ]
    dataset = Loans(
        book, Dataset(Dataset(train_df).then(*encoders).train, input_dataset.test)
    ).mixed()
    columns = [ROW_ID, LABEL, *CANDIDATE_FEATURES]
    out.write_all(
        train=dataset.train.select(
            *columns, FOLD, *OUT_OF_FOLD_PURPOSE_COLUMNS.values()
        ),
        test=dataset.test.select(columns),
    )
    out.save_model("model", *dataset.stages)


def _rebalance(encoded: Workspace, out: Workspace) -> None:
    """Oversample the training set. Duplicated rows keep their original fold to avoid leakage between folds."""
    out.write("train", oversample(encoded.read("train")))


def _select(rebalanced: Workspace, out: Workspace) -> None:
    with TrainingSet(rebalanced.read("train"), CANDIDATE_FEATURES) as training_set:
        result = select_beating_noise(training_set, FOREST)
    rows = [
        (name, importance, name in result.selected)
        for name, importance in result.importances.items()
    ]
    out.write(
        "features",
        create_literal_df(
            out.spark, rows, "feature string, importance double, selected boolean"
        ),
    )
    if not result.selected:
        raise ValueError(
            f"No feature is more important than random noise; see {out.path('features')}"
        )


def _tune(
    derived: Workspace,
    encoded: Workspace,
    rebalanced: Workspace,
    selected: Workspace,
    out: Workspace,
) -> None:
    """Run a grid search, then fit the threshold on the non-oversampled training set so the test set stays held out."""
    features = sorted(
        row.feature for row in selected.read("features").filter("selected").collect()
    )

    def get_fold_features(fold: int | None) -> list[str]:
        return [
            OUT_OF_FOLD_PURPOSE_COLUMNS.get(fold, name) if name == "purpose" else name
            for name in features
        ]

    with TrainingSet(
        rebalanced.read("train"), [*features, *OUT_OF_FOLD_PURPOSE_COLUMNS.values()]
    ) as training_set:
        search = grid_search(
            training_set, FOREST, PARAM_GRID, features=get_fold_features
        )
    threshold = metrics.fit_threshold(score_rows(search.model, encoded.read("train")))
    out.write("fold_scores", search.fold_scores(out.spark))
    preprocessing_stages = [
        *derived.load_model("model").stages,
        *encoded.load_model("model").stages,
    ]
    out.save_model("model", *preprocessing_stages, search.model, threshold)


def _evaluate(split: Workspace, tuned: Workspace, out: Workspace) -> None:
    scores = out.write(
        "scores", score_train_and_test(tuned.load_model("model"), _read_dataset(split))
    )
    out.write_all(
        metrics=metrics.binary_metrics(scores, ["dataset"]),
        class_reports=metrics.class_report(scores, ["dataset"]),
    )


def _explain(encoded: Workspace, tuned: Workspace, out: Workspace) -> None:
    classifier = tuned.load_model("model").stages[-2]
    ensemble = TreeEnsemble.from_classifier(out.spark, classifier)
    contributions = shap.with_contributions(
        encoded.read("test"), ensemble, classifier.features, [ROW_ID]
    )
    reasons = out.write(
        "reasons", shap.with_top_attribute(contributions, classifier.features)
    )
    out.write("contributions", shap.rank_contributions(reasons, classifier.features))
