from hypothesis import HealthCheck, settings

# Disable timing checks: Spark's threads compete with these tests for CPU, making timings unreliable.
settings.register_profile(
    "beside_spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside_spark")
