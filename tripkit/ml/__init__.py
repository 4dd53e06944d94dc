"""The tip model: a linear regression of tip_amount on seven trip features, trained and applied with MLlib."""
