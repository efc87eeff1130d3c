"""The jobs: set-up, training, scoring, evaluation and scheduled runs."""
