"""Staff attrition: exploratory analysis, classifiers and evaluation of external risk ratings."""
