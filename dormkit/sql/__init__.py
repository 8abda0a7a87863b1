"""The four reports as SQL files in Spark's dialect, and a runner for user SQL files."""
