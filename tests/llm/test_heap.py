"""Test that a curation step reclaims JVM heap memory left by earlier steps."""

from oxywarn.llm import curation


def test_curation_step_triggers_jvm_garbage_collection(spark, monkeypatch):
    spark._jvm.System.gc()
    weak_ref = spark._jvm.java.lang.ref.WeakReference("left by an earlier step")
    monkeypatch.setattr(curation, "drop_near_duplicates", lambda docs: docs)
    curation.remove_near_duplicates(spark, spark.range(1), "")
    assert weak_ref.get() is None
