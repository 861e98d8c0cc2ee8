"""Models over the grades: student profiles (MLlib k-means), early academic warnings, grade predictions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions import grading as G
from registrar.operators.keyed import dealt_out
from registrar.plans.analytics import uniform_draw
from registrar.plans.calibration import fit_grade_effects, predict_grades
from registrar.plans.reports import term_gpa_rows
from registrar.sources import uploads as U
from registrar.sources.tables import AcademicTables, workspace


def subject_area(idsubject):
    """The letter prefix of a subject id, e.g. 'KTH' for 'KTH2105'."""
    return F.regexp_extract(idsubject, r"^([A-Za-z]+)", 1)


def student_clusters(db: AcademicTables, k: int = 6, seed: int = 7) -> DataFrame:
    """Group students into ``k`` profiles by mean grade per subject area (k-means).

    Areas come from the subject catalogue (a fixed-size table).  A student's
    missing area takes the student's overall mean, so the profile describes
    relative strengths.  Grades outside 0 to 10 are typing errors and don't
    count, or a few such students would take whole clusters.  Output: idstudent, cluster, graded, mean_grade,
    strongest_area, weakest_area.
    """
    areas = [
        r[0] for r in db.subjects.select(subject_area(F.col("idsubject")).alias("a"))
        .filter(F.col("a") != "").distinct().orderBy("a").collect()
    ]
    graded = db.grades.filter(F.col("grade").between(0, 10)).select(
        "idstudent", "grade", subject_area(F.col("idsubject")).alias("area")
    )
    graded = dealt_out(graded, db.grades.count(), "idstudent")
    per_area = graded.groupBy("idstudent").pivot("area", areas).agg(F.avg("grade"))
    overall = graded.groupBy("idstudent").agg(
        F.count(F.lit(1)).alias("graded"), F.avg("grade").alias("mean_grade")
    )
    wide = overall.join(per_area, "idstudent")
    filled = wide.select(
        "idstudent", "graded", "mean_grade",
        *[F.coalesce(F.col(f"`{a}`"), F.col("mean_grade")).alias(f"area_{a}") for a in areas],
    )
    features = [f"area_{a}" for a in areas] + ["mean_grade"]
    workspace(db.grades.sparkSession)
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(filled).checkpoint()
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    labelled = model.transform(scaled)
    area_scores = F.array(*[F.struct(F.col(f"area_{a}").alias("v"), F.lit(a).alias("a")) for a in areas])
    return labelled.select(
        "idstudent", F.col("cluster").cast("int").alias("cluster"), "graded", "mean_grade",
        F.array_max(area_scores)["a"].alias("strongest_area"),
        F.array_min(area_scores)["a"].alias("weakest_area"),
    )


def _first_terms(db: AcademicTables) -> DataFrame:
    """Per student and its first three (non-NULL) terms: position, GPA and term features."""
    rows = db.grades.filter(F.col("term").isNotNull())
    gpas = term_gpa_rows(rows, db.subjects)
    extra = rows.groupBy("idstudent", "term").agg(
        F.avg("grade").alias("mean_grade"),
        F.count_if(G.failed("grade")).alias("failed"),
    )
    w = Window.partitionBy("idstudent").orderBy("term")
    return (
        gpas.join(extra, ["idstudent", "term"])
        .withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= 3)
    )


def warning_examples(db: AcademicTables) -> DataFrame:
    """One row per student with three or more terms: features of terms 1-2 and the label."""
    terms = _first_terms(db)

    def at(pos: int, col: str, alias: str):
        return F.max(F.when(F.col("pos") == pos, F.col(col))).alias(alias)

    per = terms.groupBy("idstudent").agg(
        F.count(F.lit(1)).alias("n_terms"),
        at(1, "gpa", "g1"), at(2, "gpa", "g2"), at(3, "gpa", "g3"),
        at(1, "mean_grade", "m1"), at(2, "mean_grade", "m2"),
        at(1, "failed", "f1"), at(2, "failed", "f2"),
        at(1, "credits", "c1"), at(2, "credits", "c2"),
    ).filter(F.col("n_terms") >= 3)
    label = F.coalesce(
        (F.col("g1") > F.col("g2")) & (F.col("g2") > F.col("g3")) & (F.col("g3") < F.lit(G.WARNING_GPA)),
        F.lit(False),
    ).cast("double")
    g1, g2 = F.coalesce("g1", F.lit(0.0)), F.coalesce("g2", F.lit(0.0))
    return per.select(
        "idstudent",
        label.alias("label"),
        g1.alias("x_g1"), g2.alias("x_g2"), (g1 - g2).alias("x_drop"),
        F.coalesce((F.col("g1") > F.col("g2")).cast("double"), F.lit(0.0)).alias("x_fell"),
        F.col("g1").isNull().cast("double").alias("x_g1_missing"),
        F.col("g2").isNull().cast("double").alias("x_g2_missing"),
        F.coalesce("m1", F.lit(0.0)).alias("x_m1"), F.coalesce("m2", F.lit(0.0)).alias("x_m2"),
        F.coalesce("f1", F.lit(0)).cast("double").alias("x_f1"),
        F.coalesce("f2", F.lit(0)).cast("double").alias("x_f2"),
        F.coalesce("c1", F.lit(0)).cast("double").alias("x_c1"),
        F.coalesce("c2", F.lit(0)).cast("double").alias("x_c2"),
    )


def predict_academic_warning(db: AcademicTables, folds: int = 5, seed: int = 11,
                             smoothing: float = 5.0) -> DataFrame:
    """Probability that a student meets the warning rule at the third term.

    Learned only from the first two terms: students are grouped by a profile
    (term-1 and term-2 GPA in quarter-point bins) and the probability is the
    share of flagged students with that profile, smoothed toward the share
    among students with the same term-2 bin and direction of change, and that
    toward the overall share.  It is cross-fitted: a student's probability
    counts only students of the other folds.  Learning is a handful of
    aggregations, so it grows linearly with the students.
    """
    examples = warning_examples(db)

    def quarter(col):
        return F.coalesce(F.floor(F.col(col) * F.lit(4.0)).cast("int"), F.lit(-1))

    fold = F.floor(uniform_draw(seed, "idstudent") * F.lit(folds)).cast("int")
    profiled = examples.select(
        "idstudent", "label", fold.alias("_fold"), F.lit(0).alias("_all"),
        F.when(F.col("x_g1_missing") == 1.0, F.lit(-1)).otherwise(quarter("x_g1")).alias("_b1"),
        F.when(F.col("x_g2_missing") == 1.0, F.lit(-1)).otherwise(quarter("x_g2")).alias("_b2"),
        F.col("x_fell").cast("int").alias("_fell"),
    )
    # One row per student, read by every aggregation below: computed once.
    workspace(db.grades.sparkSession)
    profiled = profiled.checkpoint()

    def other_folds(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Attach positives and counts of the row's key among the other folds."""
        per_fold = profiled.groupBy("_fold", *keys).agg(
            F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n")
        )
        totals = per_fold.groupBy(*keys).agg(F.sum("_pos").alias("_tp"), F.sum("_n").alias("_tn"))
        joined = rows.join(totals, keys, "left").join(per_fold, ["_fold", *keys], "left")
        return joined.select(
            *rows.columns,
            (F.col("_tp") - F.coalesce(F.col("_pos"), F.lit(0.0))).alias(f"{name}_pos"),
            (F.col("_tn") - F.coalesce(F.col("_n"), F.lit(0))).alias(f"{name}_n"),
        )

    scored = other_folds(profiled, ["_all"], "all")
    scored = other_folds(scored, ["_fell", "_b2"], "par")
    scored = other_folds(scored, ["_b1", "_b2"], "cell")
    m = F.lit(float(smoothing))
    p_all = F.try_divide(F.col("all_pos") + F.lit(0.5), F.col("all_n") + F.lit(1.0))
    p_par = (F.coalesce(F.col("par_pos"), F.lit(0.0)) + m * p_all) / (F.coalesce(F.col("par_n"), F.lit(0)) + m)
    p_cell = (F.coalesce(F.col("cell_pos"), F.lit(0.0)) + m * p_par) / (F.coalesce(F.col("cell_n"), F.lit(0)) + m)
    return scored.select("idstudent", p_cell.alias("probability"))


def predict_subject_grades(db: AcademicTables, uploads: DataFrame) -> DataFrame:
    """Predicted grades for (student, subject) pairs that uploads add beyond the stored grades.

    The model is the ridge two-way effects fit on the stored grades; the
    uploaded value, where valid, is returned beside the prediction so the
    error can be read off.
    """
    effects = fit_grade_effects(db.grades)
    lines = U.valid_table_lines(uploads, "grades")
    latest = lines.groupBy("idstudent", "idsubject").agg(
        F.max_by("grade", F.struct(*[F.col(c) for c in U.LINE_ORDER])).alias("uploaded_grade")
    )
    new_pairs = latest.join(db.grades.select("idstudent", "idsubject"), ["idstudent", "idsubject"], "left_anti")
    return predict_grades(effects, new_pairs).select(
        "idstudent", "idsubject", "predicted_grade", "uploaded_grade"
    )


def holdout_grade_error(db: AcademicTables, fraction: float = 0.2, seed: int = 5) -> DataFrame:
    """RMSE of the effects model and of the plain mean on a held-out share of stored grades.

    Rows are held out by a hash of their key, the model is fit on the rest,
    and both predictors are scored on the held-out rows (one output row).
    """
    g = db.grades.filter(F.col("grade").between(0.0, 10.0))
    held = uniform_draw(seed, "idstudent", "idsubject") < F.lit(float(fraction))
    effects = fit_grade_effects(g.filter(~held))
    scored = predict_grades(effects, g.filter(held))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("predicted_grade") - F.col("grade"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.lit(effects.mean) - F.col("grade"), 2))).alias("mean_rmse"),
    )
