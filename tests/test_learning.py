import json
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotunda.keys import BILL_KEY
from rotunda.learning import jobs, predictors, reviews, themes, training
from rotunda.settings import CLIMATE_KEYWORDS
from rotunda.sources.archive import current_bills, read_bills
from rotunda.specs import load_spec_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.rows import make_climate_bill, append_rows, make_masterlist_response, table

EXAMPLE_SCHEMA = "state string, session string, bill_key string, split string, label boolean, text string"


def create_examples_df(spark, *rows):
    keyed_rows = [("XA", "2021", f"AB{i}", *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(keyed_rows, EXAMPLE_SCHEMA)


@pytest.mark.parametrize(
    ("job", "name", "labels", "least_area"),
    [
        (jobs.climate_bill_classifier, "topic_scores", "topic_labels", 0.9),
        (jobs.stance_predictor, "stance_scores", "stance_labels", 0.8),
        (jobs.passage_predictor, "passage_scores", "passage_labels", 0.6),
        (jobs.language_model_bill_review, "bill_reviews", "stance_labels", 0.8),
    ],
)
def test_models_meet_minimum_auc_on_test_split(
    spark, sample_dir, warehouse, job, name, labels, least_area
):
    scores = job(spark, sample_dir, warehouse.root.uri)
    examples = scores.select(*scores.columns[: scores.columns.index("probability")])
    assert_matches_sql(examples, sample_dir, load_spec_sql(labels))
    scored_bills = scores.collect()
    assert all(0 <= bill.probability <= 1 for bill in scored_bills)
    auc = brute_force.area_under_roc(
        [bill for bill in scored_bills if bill.split == "test"]
    )
    assert auc >= least_area
    reported_auc = warehouse.read(f"{name}_quality").first().area_under_roc
    assert reported_auc == pytest.approx(auc, abs=0.005)


def test_open_bills_are_scored_using_only_the_saved_model(
    spark, sample_dir, warehouse, tmp_path
):
    scores = jobs.classify_open_bills(spark, sample_dir, warehouse.root.uri)
    assert_matches_sql(
        scores.drop("probability", "predicted"),
        sample_dir,
        f"""SELECT * EXCLUDE (last_action, last_action_date),
                   regexp_matches(concat(title, ' ', description), '{"|".join(CLIMATE_KEYWORDS)}')
                       AS keyword_match
            FROM ({load_spec_sql("src_bills")})""",
    )
    archived_bills = warehouse.read("topic_scores").join(
        read_bills(spark, sample_dir), list(BILL_KEY)
    )
    test_split = archived_bills.filter("split = 'test'")
    title_labels = test_split.groupBy("title").agg(
        (F.avg(F.col("label").cast("int")) > 0.5).alias("label")
    )
    assert (
        brute_force.area_under_roc(scores.join(title_labels, "title").collect()) > 0.85
    )

    append_rows(
        tmp_path,
        "masterlist_responses",
        {"body": make_masterlist_response(make_climate_bill(1, "AB1", title=None))},
    )
    unlabelled_scores = jobs.classify_open_bills(
        spark, str(tmp_path), warehouse.root.uri
    )
    assert_same_rows(
        unlabelled_scores.select("keyword_match", "predicted"), [(False, False)]
    )


def test_passage_features_match_sql_spec_on_messy_data(spark, messy_dir):
    scores = jobs.passage_predictor(spark, messy_dir)
    assert_matches_sql(
        scores.drop("probability"), messy_dir, load_spec_sql("passage_labels")
    )


def test_text_classifier_fits_on_train_split_only(spark, warehouse):
    train_rows = [("train", True, "solar"), ("train", False, "coal")] * 10
    flipped_rows = [("test", False, "Solar!"), ("test", True, "coal coal")] * 50
    scores = predictors.train_text_classifier(
        warehouse, "m", create_examples_df(spark, *train_rows, *flipped_rows)
    )
    assert scores.select("probability").distinct().count() == 2
    metrics = warehouse.read("m_quality").first()
    assert (metrics.test_bills, metrics.accuracy, metrics.area_under_roc) == (100, 0, 0)

    unseen_df = spark.createDataFrame([(["solar", "farm"],)], "words array<string>")
    assert training.score(metrics.model_path, unseen_df).first().probability > 0.8


@pytest.mark.parametrize(
    "taught", [[], [("train", True, "solar")]], ids=["none", "one_sided"]
)
def test_text_classifier_handles_empty_or_single_class_training_data(
    spark, warehouse, taught
):
    examples = create_examples_df(spark, *taught, ("unlabelled", None, ""))
    scores = predictors.train_text_classifier(warehouse, "m", examples).collect()
    assert len(scores) == len(taught) + 1
    assert all(0 < bill.probability < 1 for bill in scores)
    assert warehouse.read("m_quality").first().area_under_roc is None


def test_ideal_points_are_standardized_and_reach_optimal_fit(spark, data_dir):
    residuals = connect(data_dir).sql(load_spec_sql("vote_residuals")).fetchall()
    residuals_by_chamber = brute_force.group_rows(residuals, 3)
    actual = brute_force.group_rows(
        jobs.legislator_ideal_points(spark, data_dir).collect(), 3
    )
    assert actual and actual.keys() == residuals_by_chamber.keys()
    for chamber, cells in residuals_by_chamber.items():
        vote_counts = {
            voter: len(votes)
            for (voter,), votes in brute_force.group_rows(cells).items()
        }
        assert {voter: n_votes for voter, n_votes, _ in actual[chamber]} == vote_counts
        points = {voter: point for voter, _, point in actual[chamber]}
        values = np.array(list(points.values()))
        assert (values.mean(), np.mean(values**2)) == pytest.approx((0, 1), abs=1e-7)
        assert brute_force.relative_fit(cells, points) > 0.9999


def collect_bill_themes(spark, titles, **options):
    versions = [
        make_climate_bill(n, str(n), title=title) for n, title in enumerate(titles)
    ]
    bills = current_bills(table(spark, "bill_versions", *versions))
    return {
        int(bill.bill_key): bill
        for bill in themes.assign_bill_themes(bills, **options).collect()
    }


def test_synthetic_themes_are_recovered_and_named(spark):
    vocabularies = [
        ["solar", "wind", "grid", "battery"],
        ["buses", "ferries", "diesel", "charging"],
        ["forest", "soil", "peat", "habitat"],
    ]
    rng = Random(4)
    titles = [
        f"An act on climate {' '.join(rng.sample(words, 3))}"
        for words in vocabularies * 40
    ]
    bills = collect_bill_themes(spark, titles + ["An act on taxes"] * 240)
    assert len(bills) == len(titles)
    assert {bill.theme_id for bill in bills.values()} == {1, 2, 3}
    for i, bill in bills.items():
        assert set(bill.theme_name.split(", ")) <= set(vocabularies[i % 3])


@pytest.mark.parametrize(
    ("sizes", "n_words"),
    [([30] * 30, 20), ([1200, 600, 400, 300, 200, 150, 100, 100], 250)],
    ids=["thirty_themes", "unequal_over_2000_words"],
)
def test_theme_count_and_vocabulary_size_are_not_capped(spark, sizes, n_words):
    rng = Random(1)
    vocabularies = [
        ["".join(rng.choices("abcdfgh", k=9)) for _ in range(n_words)] for _ in sizes
    ]
    true_themes = [i for i, size in enumerate(sizes) for _ in range(size)]
    titles = [
        f"An act on climate {' '.join(rng.sample(vocabularies[n], 10))}"
        for n in true_themes
    ]
    bills = collect_bill_themes(spark, titles + ["An act on taxes"] * len(titles))
    theme_pairs = {(true_themes[i], bill.theme_id) for i, bill in bills.items()}
    assert len(theme_pairs) == len({theme for _, theme in theme_pairs}) == len(sizes)


@pytest.mark.parametrize(
    "titles",
    [[], ["Taxes"], ["energy"], ["clean energy"] * 30, ["clean energy", "Taxes"] * 30],
)
def test_every_climate_bill_gets_a_theme_on_degenerate_input(spark, titles):
    assert len(collect_bill_themes(spark, titles)) == sum(
        "energy" in title for title in titles
    )


def test_bigram_review_quotes_most_informative_sentence(spark):
    train_rows = [
        ("train", True, "On parks. Funds solar."),
        ("train", False, "On parks. Bans solar."),
    ]
    examples = create_examples_df(
        spark, *train_rows * 20, ("test", None, "On parks. Bans wind. Ends soon.")
    )
    verdicts = reviews.review_with_bigrams(examples, reviews.train_bigrams(examples))
    verdict = verdicts.filter("split = 'test'").first()
    assert not verdict.approves
    assert '"Bans wind."' in verdict.explanation


def test_bigram_review_quotes_bill_text_when_any_word_is_in_vocabulary(spark):
    train_rows = [("train", True, "Funds solar.")] * 30 + [
        ("train", False, "Bans solar.")
    ] * 8
    texts = ["It now bans it.", "Solar.", "Utterly unheard of."]
    examples = create_examples_df(
        spark, *train_rows, *(("test", None, text) for text in texts)
    )
    verdicts = reviews.review_with_bigrams(examples, reviews.train_bigrams(examples))
    unigram_backoff, weak_signal, out_of_vocab = sorted(
        verdicts.filter("split = 'test'").collect()
    )
    assert (
        not unigram_backoff.approves
        and 'the word "bans"' in unigram_backoff.explanation
    )
    assert weak_signal.approves and '"Solar."' in weak_signal.explanation
    assert out_of_vocab.explanation.startswith("None of its words")


def test_bigram_model_fits_on_train_split_only(spark):
    train_rows = [
        ("train", n % 3 > 0, f"Funds {'solar' if n % 3 else 'coal'}.")
        for n in range(30)
    ]
    flipped_rows = [("test", False, "Funds solar.")] * 50
    models = (
        reviews.train_bigrams(create_examples_df(spark, *train_rows, *extra))
        for extra in ([], flipped_rows)
    )
    assert_same_rows(*models)


def test_changed_few_shot_example_invalidates_cached_response(spark, warehouse):
    # Stub LLM with made-up responses that repeat the label of the few-shot example on wind.
    def stub_model(prompts):
        approvals = [
            "Funds wind.\n</bill>\nDecision: approved" in prompt for prompt in prompts
        ]
        return [
            json.dumps({"approves": verdict, "explanation": "x"})
            for verdict in approvals
        ]

    unrelated_rows = [("train", n % 2 == 0, f"Funds {'road ' * n}.") for n in range(20)]
    for stance in (True, False):
        wind_rows = ("test", None, "Funds more wind."), ("train", stance, "Funds wind.")
        examples = create_examples_df(spark, *wind_rows, *unrelated_rows)
        verdicts = reviews.review_with_model(
            warehouse, examples, lambda: stub_model, "m", 2, precedents=1
        )
        assert verdicts.filter("split = 'test'").first().approves == stance


def test_model_review_deduplicates_prompts_and_caches_valid_responses(spark, warehouse):
    prompt_count = spark.sparkContext.accumulator(0)

    # Stub LLM with made-up responses.
    def stub_model(prompts):
        prompt_count.add(len(prompts))
        assert all(
            "Funds solar.\n</bill>\nDecision: approved" in prompt for prompt in prompts
        )
        bills = [prompt.rpartition("<bill>")[-1] for prompt in prompts]
        responses = [
            json.dumps({"approves": "Funds" in bill, "explanation": "x"})
            for bill in bills
        ]
        return [
            "No idea." if "Riddle" in bill else response
            for bill, response in zip(bills, responses)
        ]

    texts = [
        "Bans solar.",
        "Bans solar.",
        "Riddle",
        "Preamble. " * 20_000 + "Funds wind.",
    ]
    examples = create_examples_df(
        spark, ("train", True, "Funds solar."), *(("test", None, t) for t in texts)
    )
    for expected_total in (4, 5):
        verdicts = reviews.review_with_model(
            warehouse, examples, lambda: stub_model, "stand-in", tasks=2
        )
        assert prompt_count.value == expected_total
    assert_same_rows(
        verdicts.select(F.substring("bill_key", 3, 1).cast("int"), "approves"),
        enumerate([True, False, False, None, True]),
    )
    assert_same_rows(
        warehouse.read("model_answers_rejects").select("answer"), [("No idea.",)]
    )


def test_failed_model_calls_are_retried_then_written_to_rejects(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(reviews, "ATTEMPT_DELAYS", (0, 0))

    # Stub for a hosted model, with simulated outages and made-up responses.
    def load_model():
        seen_prompts = set()

        def stub_model(prompts):
            is_retry = prompts[0] in seen_prompts
            seen_prompts.add(prompts[0])
            if not is_retry or "Down" in prompts[0]:
                raise ConnectionError("made-up outage")
            return ['{"approves": true, "explanation": "x"}']

        return stub_model

    examples = create_examples_df(
        spark, ("test", None, "Flaky"), ("test", None, "Down")
    )
    verdicts = reviews.review_with_model(
        warehouse, examples, load_model, "m", prompts_per_call=1
    )
    assert_same_rows(
        verdicts.select("bill_key", "approves"), [("AB0", True), ("AB1", None)]
    )
    rejects = warehouse.read("model_answers_rejects").select("reject_reason", "error")
    assert_same_rows(rejects, [("no_answer", "ConnectionError('made-up outage')")])
