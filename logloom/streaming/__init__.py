"""Structured Streaming versions of the incremental jobs.

Every stream reads files (a landing folder, or a topic export) with a
checkpoint, so a stopped job resumes where it stopped and no input is read
twice.  Running aggregates keep their state in the state store and write the
changed rows of each micro-batch to a changelog table keyed by batch id;
writing a batch id again replaces that batch's folder, so a replayed batch
changes nothing.
"""
