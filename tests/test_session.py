from fleetlens.session import run_dir, shared_dir, use_utc


def test_shared_folder_comes_from_the_checkpoint_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    folder = shared_dir(spark)
    assert folder.replace("file:", "").startswith(configured)
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(folder + "/fleetlens/job/")


def test_sessions_are_pinned_to_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
