"""Readers and writers: message feeds, the soil sheet, delimited text, split folders."""
