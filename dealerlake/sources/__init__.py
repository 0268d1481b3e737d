"""Readers and writers for raw inputs and landed stores."""
