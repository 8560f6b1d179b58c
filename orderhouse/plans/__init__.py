"""Batch jobs that write to the lake. Each can be interrupted at any point and safely rerun."""
