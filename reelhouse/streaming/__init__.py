"""Structured Streaming jobs: incremental lake ingest, running counts and table upserts.

Every job runs with a checkpoint in the shared checkpoint folder and can use a
run-until-caught-up trigger, so a scheduled run processes exactly the files that
landed since the previous one, and a restart after a failure neither repeats nor
skips input.
"""
