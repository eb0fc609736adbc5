"""Multi-step jobs that write tables and files: lake exports, backfills, model loads."""
