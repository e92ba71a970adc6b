from rotunda.cli import main

main()
