"""Models that predict values missing from the sources. Training and inference run on Spark."""

from datetime import datetime

# Data before this cutoff is used for training; the rest is held out.
TRAINING_CUTOFF = datetime(2018, 7, 1)
