"""Current-state tables from field-survey submissions about deployed instruments.

Survey visits and instrument records go in; current deployments, form
pick-lists and retrieval schedules come out, as Spark DataFrame jobs.
"""
