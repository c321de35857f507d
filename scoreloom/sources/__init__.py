"""Readers and writers: tables, CSV, workbooks, versioned outputs and the chat endpoint."""
