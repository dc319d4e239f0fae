"""Network jobs: all-pairs distances for many small graphs, each received as a full snapshot in one message."""
