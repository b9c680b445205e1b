from closingbell.plans import views


def test_shared_view_built_once_and_released(spark):
    builds = []

    def build():
        builds.append(1)
        # A made-up company row.
        return spark.createDataFrame([("AAA", "Alpha Co")], "ticker string, name string")

    first = views.shared_view(spark, "companies_under_test", build)
    again = views.shared_view(spark, "companies_under_test", build)
    assert len(builds) == 1
    assert again.collect() == first.collect()
    assert spark.catalog.isCached("companies_under_test")
    other = spark.createDataFrame([(1,)], "x int")
    other.createOrReplaceTempView("other_cached")
    spark.catalog.cacheTable("other_cached")
    assert views.release_view(spark, "companies_under_test")
    assert not spark.catalog.tableExists("companies_under_test")
    # Releasing one view leaves every other cached table alone.
    assert spark.catalog.isCached("other_cached")
    assert not views.release_view(spark, "companies_under_test")
    spark.catalog.uncacheTable("other_cached")
