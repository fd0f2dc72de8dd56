"""Column expressions shared by the jobs: date parsing, indices, message codecs."""
