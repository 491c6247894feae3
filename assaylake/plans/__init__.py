"""The lake's main jobs: landing to bronze, bronze to silver, silver to gold, and the end-to-end pipeline."""
