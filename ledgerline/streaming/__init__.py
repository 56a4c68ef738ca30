"""Structured Streaming forms of the jobs: feed syncs, outbox drain and upsert, webhooks, live revenue.

Every stream keeps its progress in a checkpoint below the shared checkpoint
folder and writes each micro-batch into its own ``batch_id=N`` folder with
overwrite, so replaying a micro-batch after a crash rewrites the same rows
instead of adding them twice, and a restart resumes from the checkpoint.
"""
