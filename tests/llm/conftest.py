from hypothesis import HealthCheck, settings

# Disable the per-example deadline because Spark competes with these tests for machine resources.
settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
