"""Multi-step jobs: mart refresh and export, ingestion, studies, incremental runs, models."""
