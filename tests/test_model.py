from pyspark.sql import functions as F

from cadastra.plans import model
from cadastra.plans.borrowers import FEATURE_COLUMNS


def test_model_beats_chance_on_held_out_rows(spark):
    # Made-up feature rows: seized rows borrow more per unit of price.
    rows = []
    for i in range(2000):
        seized = 1 if i % 10 == 0 else 0
        leverage = (1.2 if seized else 4.0) + (i % 7) * 0.1
        rows.append((seized, leverage, 50.0 + (i % 13), 1.0 + (i % 3), 1 + i % 4))
    df = spark.createDataFrame(rows, "seized int, raw_price_to_loan double, annual_amount double, "
                                     "weighted_properties double, loan_count long")
    train, test = df.randomSplit([0.7, 0.3], seed=5)
    fitted = model.fit_seizure_model(train)
    scored = model.score_rows(fitted, test)
    acc = scored.select(F.avg((F.col("predicted") == F.col("seized")).cast("double"))).first()[0]
    assert acc > 0.95
    assert set(scored.columns) >= {"seized", "seizure_probability", "predicted", *FEATURE_COLUMNS}


def test_every_row_is_scored_and_people_stay_together(spark):
    # Made-up loan rows; a third of them lack an amount.
    rows = [(f"n{i // 2}", "1", int(i % 10 < 2), 100.0 if i % 10 < 2 else 400.0, None if i % 3 == 0 else 90.0 + i % 5,
             5, 1.0, 2) for i in range(3000)]
    people = spark.createDataFrame(rows, "name string, id_no string, seized int, price double, amount double, "
                                         "years long, weighted_properties double, loan_count long")
    found = model.evaluate_seizure_model(people).first()
    again = model.evaluate_seizure_model(people.repartition(7)).first()
    assert found["train_rows"] + found["test_rows"] == 3000 and found["test_rows"] == again["test_rows"]
    assert found["train_seized"] + found["true_positives"] + found["false_negatives"] == 600
    assert found["precision"] > 0.5 and found["recall"] > 0.5
    features = people.selectExpr("seized", "price / amount raw_price_to_loan", "amount / years annual_amount",
                                 "weighted_properties", "loan_count")
    assert model.seizure_risk_model(features).count() == 3000
