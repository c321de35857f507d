"""Jobs that predict pass probability, token usage and prompt tier.

Each job trains on an 80% split and predicts all rows. Its output contains the fitted ``model``,
the ``predictions``, and ``quality`` metrics comparing it to a baseline on the held-out 20%.
``predict_pass_probability``, ``score_tokens`` and ``predict_tiers`` apply a saved model to new
rows.
"""

import logging

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import column
from scoreloom.learning.effects import EffectModel
from scoreloom.operators.salting import join_lookup
from scoreloom.sources import storage
from scoreloom.sources.tables import read_table, repartition_if_small
from scoreloom.sources.versions import resolve_output_location, publish

log = logging.getLogger(__name__)

TIERS = ("easy", "medium", "hard")


def _mark_held_out(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("held_out", F.col(key) % 5 == 0)


def _load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mark_held_out(
        read_table(spark, data_dir, "evals").drop("score", "scored_at"), "row_id"
    )


def _save_predictions_and_metrics(
    predictions: DataFrame,
    folder: str,
    metric_name: str,
    model_metric: Column,
    baseline_metric: Column,
) -> DataFrame:
    """Save the predictions and the held-out mean of a per-row metric for the model and baseline."""
    saved_df = storage.save_table(predictions, f"{folder}/predictions")
    metrics_df = saved_df.filter("held_out").agg(
        F.lit(metric_name).alias("metric"),
        F.count(model_metric).alias("held_out_rows"),
        F.avg(model_metric).alias("model"),
        F.avg(baseline_metric).alias("baseline"),
    )
    log.info(
        "held-out quality: %s",
        storage.save_table(metrics_df, f"{folder}/quality").first(),
    )
    return saved_df


def _with_token_bucket(answers: DataFrame) -> DataFrame:
    return answers.withColumn("token_band", F.floor(F.log2("tokens")))


def predict_pass_probability(answers: DataFrame, model_folder: str) -> DataFrame:
    """Add ``pass_probability`` to rows with a model, category, prompt_id and tokens."""
    model = EffectModel.load(answers.sparkSession, model_folder)
    return model.predict(_with_token_bucket(answers), "pass_probability").drop(
        "token_band"
    )


def predict_pass(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each answer's pass probability before it is scored, to help prioritize review."""
    answers = _load_answers(spark, data_dir)
    train_df = _with_token_bucket(answers).filter("NOT held_out AND passed IS NOT NULL")
    factors = ["model", "category", "token_band", "prompt_id"]

    def log_loss(probability: Column) -> Column:
        return -F.log(
            F.when(F.col("passed"), probability).when(~F.col("passed"), 1 - probability)
        )

    with publish(
        spark, resolve_output_location(spark, output, "predict_pass")
    ) as folder:
        model = EffectModel.fit(
            train_df, factors, F.col("passed"), f"{folder}/model", binary=True
        )
        scored_df = predict_pass_probability(answers, model.folder)
        predictions = scored_df.select(
            "row_id", "held_out", "passed", "pass_probability"
        )
        losses = log_loss(F.col("pass_probability")), log_loss(F.lit(model.mean))
        return _save_predictions_and_metrics(predictions, folder, "log_loss", *losses)


def _join_prompt_features(calls: DataFrame, prompts: DataFrame) -> DataFrame:
    """Join prompt features to the calls, deriving them first to avoid shuffling question text."""
    prompt_features = prompts.select(
        "prompt_id",
        F.floor(3 * F.log2(F.length("question"))).alias("length_band"),
        F.xxhash64("question").alias("wording"),
    )
    return join_lookup(calls, prompt_features, "prompt_id")


def _with_predicted_tokens(features_df: DataFrame, model: EffectModel) -> DataFrame:
    return model.predict(features_df, "_log").withColumn(
        "predicted_tokens", F.exp("_log")
    )


def score_tokens(calls: DataFrame, prompts: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_tokens`` to rows with a model, category and prompt_id."""
    model = EffectModel.load(calls.sparkSession, model_folder)
    scored_df = _with_predicted_tokens(_join_prompt_features(calls, prompts), model)
    return scored_df.select(*map(column, calls.columns), "predicted_tokens")


def predict_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a model's typical token usage per question, to budget a run in advance."""
    answers = _load_answers(spark, data_dir)
    prompts = read_table(spark, data_dir, "prompts")
    factors = ["model", "category", "length_band", "wording"]

    def absolute_log_error(prediction: Column) -> Column:
        return F.abs(F.log(prediction) - F.log("tokens"))

    output = resolve_output_location(spark, output, "predict_tokens")
    with storage.scratch_tables(spark) as save_scratch, publish(
        spark, output
    ) as folder:
        features_df = save_scratch(
            _join_prompt_features(answers.drop("passed"), prompts)
        )
        train_df = features_df.filter("NOT held_out AND tokens > 0")
        median = train_df.agg(F.percentile_approx("tokens", 0.5)).first()[0] or 1
        model = EffectModel.fit(train_df, factors, F.log("tokens"), f"{folder}/model")
        scored_df = _with_predicted_tokens(features_df, model)
        predictions = scored_df.select(
            "row_id", "held_out", "tokens", "predicted_tokens"
        )
        errors = absolute_log_error(F.col("predicted_tokens")), absolute_log_error(
            F.lit(median)
        )
        return _save_predictions_and_metrics(
            predictions, folder, "absolute_log_error", *errors
        )


def _with_ngram_features(prompts: DataFrame) -> DataFrame:
    """Hash each question's character bigrams and trigrams, so no word segmentation is needed."""
    # Add boundary markers so that the n-grams capture how a question starts and ends.
    text = F.concat(
        F.lit("\x02"), F.coalesce(F.lower("question"), F.lit("")), F.lit("\x03")
    )
    ngrams = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}})).")) for n in (2, 3)]
    hashing_tf = HashingTF(
        inputCol="_grams", outputCol="features", numFeatures=1 << 16, binary=True
    )
    return hashing_tf.transform(prompts.withColumn("_grams", F.concat(*ngrams)))


def predict_tiers(prompts: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_tier`` to rows with a question."""
    tiers = storage.read_text(prompts.sparkSession, f"{model_folder}/tiers.txt").split()
    if len(tiers) == 1:
        return prompts.withColumn("predicted_tier", F.lit(tiers[0]))
    scored_df = NaiveBayesModel.load(f"{model_folder}/classifier").transform(
        _with_ngram_features(prompts)
    )
    tier = F.get(F.lit(tiers), F.col("prediction").cast("int"))
    return scored_df.select(*map(column, prompts.columns), tier.alias("predicted_tier"))


def predict_prompt_tier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every prompt's tier with naive Bayes trained on the text of labelled prompts."""
    raw_prompts = repartition_if_small(
        read_table(spark, data_dir, "prompts"), "prompt_id"
    )
    prompts = _mark_held_out(raw_prompts, "prompt_id")
    is_labelled = F.col("tier").isin(*TIERS)
    train_df = prompts.filter(is_labelled & ~F.col("held_out"))
    tier_counts = (
        train_df.groupBy("tier")
        .count()
        .orderBy(F.desc("count"), "tier")
        .head(len(TIERS))
    )
    tiers = [row.tier for row in tier_counts] or [TIERS[0]]

    def is_correct(tier: Column) -> Column:
        return F.when(is_labelled, (tier == F.col("tier")).cast("int"))

    with publish(
        spark, resolve_output_location(spark, output, "predict_prompt_tier")
    ) as folder:
        storage.create_text_file(spark, f"{folder}/model/tiers.txt", "\n".join(tiers))
        if len(tiers) > 1:
            label = F.array_position(F.lit(tiers), F.col("tier")) - 1
            features_df = _with_ngram_features(train_df).withColumn("label", label)
            NaiveBayes().fit(features_df).save(f"{folder}/model/classifier")
        scored_df = predict_tiers(prompts, f"{folder}/model")
        predictions = scored_df.select(
            "prompt_id", "held_out", "tier", "predicted_tier"
        )
        accuracies = is_correct(F.col("predicted_tier")), is_correct(F.lit(tiers[0]))
        return _save_predictions_and_metrics(
            predictions, folder, "accuracy", *accuracies
        )
