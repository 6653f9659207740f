"""Reports on editing progress and remaining work for legal documents."""
