"""The llm tests use the fixtures of the folder above."""
