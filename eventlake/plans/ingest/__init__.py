"""Ingestion of signed marketing payloads (callbacks and bulk export files) into Bronze tables."""
