"""labelwise: active learning for short-text sentiment on Spark.

Load labelled and unlabelled posts, split them reproducibly, clean the text,
build TF-IDF features, train and tune a logistic-regression classifier, pick
the posts most worth labelling next, attach their labels, retrain, and report
the learning curve, with keyword search over the same tables. Every step is a
DataFrame, MLlib or Structured Streaming job.
"""
