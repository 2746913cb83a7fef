from wardline.operators import selections as sel
from wardline.operators import visits as vis

from tests.compare import assert_same_rows


def test_ed_encounters(spark, sf_dir, duck):
    n = assert_same_rows(sel.ed_encounters_job(spark, sf_dir), duck.sql(sel.ED_ENCOUNTERS_SQL))
    assert n > 0


def test_primary_care(spark, sf_dir, duck):
    assert_same_rows(sel.primary_care_encounters_job(spark, sf_dir),
                     duck.sql(sel.PRIMARY_CARE_ENCOUNTERS_SQL))


def test_lab_observations(spark, sf_dir, duck):
    assert_same_rows(sel.lab_observations_job(spark, sf_dir), duck.sql(sel.LAB_OBSERVATIONS_SQL))


def test_drop_after_death(spark, sf_dir, duck):
    assert_same_rows(sel.drop_after_death_job(spark, sf_dir), duck.sql(sel.DROP_AFTER_DEATH_SQL))


def test_encounter_observation_context(spark, sf_dir, duck):
    assert_same_rows(sel.encounter_observation_context_job(spark, sf_dir),
                     duck.sql(sel.ENCOUNTER_OBSERVATION_CONTEXT_SQL))


def test_dim_patient_keys_unique(spark, sf_dir):
    df = sel.dim_patient_job(spark, sf_dir)
    assert df.count() == df.select("patient_sk").distinct().count()


def test_ed_visit_features(spark, sf_dir, duck):
    n = assert_same_rows(vis.ed_visit_features_job(spark, sf_dir),
                         duck.sql(vis.ED_VISIT_FEATURES_SQL))
    assert n > 0


def test_latest_observation(spark, sf_dir, duck):
    assert_same_rows(vis.latest_observation_job(spark, sf_dir), duck.sql(vis.LATEST_OBSERVATION_SQL))


def test_active_at_encounter(spark, sf_dir, duck):
    assert_same_rows(vis.active_at_encounter_job(spark, sf_dir),
                     duck.sql(vis.ACTIVE_AT_ENCOUNTER_SQL))


def test_return_visits(spark, sf_dir, duck):
    assert_same_rows(vis.return_visits_job(spark, sf_dir), duck.sql(vis.RETURN_VISITS_SQL))


def test_patient_timeline(spark, sf_dir, duck):
    cols = ["PATIENT", "seq", "time", "kind", "code", "description"]
    assert_same_rows(vis.patient_timeline_job(spark, sf_dir), duck.sql(vis.PATIENT_TIMELINE_SQL),
                     columns=cols)


def test_length_of_stay(spark, sf_dir, duck):
    assert_same_rows(vis.length_of_stay_job(spark, sf_dir), duck.sql(vis.LENGTH_OF_STAY_SQL))
