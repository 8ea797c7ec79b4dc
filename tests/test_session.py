from edupanel.session import run_dir, shared_root


def test_run_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job/") and b.startswith(root + "/job/")
