"""leadflow: sales-lead analytics as Spark DataFrame jobs.

CRM exports, call transcripts, email threads, model replies, score writes and
signed webhook requests go in; lead marts, chunk indexes, retrieval results,
scores, routing decisions, rep assignments, CRM events and alerts come out.
Every job is a lazy DataFrame plan, so Catalyst prunes columns, pushes filters
into the Parquet scans and plans the shuffles.
"""

AS_OF = "2027-01-01 00:00:00"
