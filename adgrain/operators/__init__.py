"""DataFrame -> DataFrame operators of the dimension refresh and the performance fact."""
