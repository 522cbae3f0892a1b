from hypothesis import settings

# Use deterministic examples, and disable the deadline because Spark's JVM competes for CPU.
settings.register_profile("steady", deadline=None, derandomize=True)
settings.load_profile("steady")
